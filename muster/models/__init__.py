"""Models trained on attendance data.

Each job trains on the rows up to a cutoff date, saves the model under ``models`` in its output
directory, and writes evaluation metrics for the later, held-out rows under ``quality``.
"""
