"""Batch jobs that persist their results and are safe to rerun after an interruption.

Each takes ``(spark, data_dir, output_dir, ...)``. Omit ``output_dir`` for a trial run that writes
to scratch space, which is retained until the application exits.
"""
