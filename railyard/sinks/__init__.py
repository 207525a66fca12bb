"""Sinks: file-backed topics, batch-id-named outputs and versioned tables."""
