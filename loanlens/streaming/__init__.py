"""Streaming jobs that incrementally update tables as files, responses and payments arrive.

Each job processes the available data and then stops, which suits scheduled runs. Progress is
checkpointed in the target directory, so the next run resumes after a finished or interrupted one.

Late rows are never dropped, so state cannot expire. Unbounded state is therefore stored in the
job's own tables rather than in executor memory. For large tables, a batch writes only the changed
rows. Batch replays are idempotent.
"""
