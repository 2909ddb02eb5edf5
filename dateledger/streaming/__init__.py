"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint under the session's shared checkpoint folder, and writes its result
so that a replayed or restarted micro-batch never adds a row twice.
"""
