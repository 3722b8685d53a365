"""Structured Streaming jobs.

All jobs keep their progress in a checkpoint and write idempotently, so a
stop or an executor loss at any point, followed by a restart, yields the
same stored result with nothing lost or written twice.
"""
