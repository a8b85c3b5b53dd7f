"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder (offsets, and state
for stateful operators), so a restarted query resumes where it stopped.
Sinks are idempotent: each micro-batch either overwrites a complete result
or merges rows that carry a key's full current value, so a batch replayed
after a failure changes nothing.
"""
