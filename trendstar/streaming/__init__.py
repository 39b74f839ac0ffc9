"""Structured Streaming jobs that incrementally update tables as rows arrive.

Data can arrive weeks late, so no job uses a watermark: late rows are never dropped, and final
results do not depend on arrival order or batch boundaries. Every job resumes from its checkpoint
directory with exactly-once semantics.
"""
