"""Sources: raw text files, stored tables and file-backed topics, in batch and as streams."""
