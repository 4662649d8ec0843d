"""Structured Streaming jobs over ledger extracts landing as files.

Each job reads a landing folder of ledger files as a stream, drops exact
duplicate lines by a digest of each line seen, and keeps its output current
with checkpointed, replay-safe writes: a batch that is replayed after a failure
rewrites exactly what its first attempt wrote.
"""
