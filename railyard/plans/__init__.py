"""Jobs over stored tables: each function takes a session and the folder holding the tables.

Outputs that a job must leave behind (reject tables, topics, collections)
go to a fresh folder under the session's checkpoint folder unless a path is
given.
"""
