"""I/O for source tables, result tables, CSV exports and scratch storage."""
