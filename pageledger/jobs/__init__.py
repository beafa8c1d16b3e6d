"""Table-to-table batch jobs.

Every job validates its arguments and input schema before writing, and is idempotent, even after
an interrupted write. Where a job has an output table, it defaults to the input table.
"""
