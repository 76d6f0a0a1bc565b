"""Structured Streaming jobs over report and roster file sources.

Each ``start_`` function starts a job that resumes from its checkpoint in the output folder. Each
``stream_`` function replays historical data through that job and returns the resulting table.

Workout dates are entered manually and rows can arrive months late, so no job drops rows with a
watermark. Jobs also keep no per-post streaming state: each micro-batch is compared with a stored
table of posts, reading only the months that the batch affects.
"""
