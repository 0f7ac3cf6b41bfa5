"""Structured Streaming versions of the counts, kept current as files land.

Every stream reads a landing folder as a file source (files are taken in
modification-time order, i.e. landing order), keeps its progress and state in a
checkpoint folder, and stores its result as a table. A stop and restart at any
point resumes from the checkpoint: no file is counted twice or missed.
"""
from .sessions import card_use_stream, late_rows, read_sessions
from .unified import unified_stream

__all__ = [
    "unified_stream",
    "card_use_stream",
    "late_rows",
    "read_sessions",
]
