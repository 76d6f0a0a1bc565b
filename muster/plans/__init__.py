"""Analyses, organized by subject.

Functions named with a verb or ``with_`` are DataFrame transformations. Functions named after a
result take ``(spark, data_dir)``, read the source tables and apply those transformations.
"""
