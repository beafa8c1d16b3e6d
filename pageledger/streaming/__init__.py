"""Structured Streaming queries that keep tables up to date.

Late data is never dropped, so there are no watermarks and state grows by a small entry per key. Use the RocksDB state
store, as configured in ``pageledger.session``. Each micro-batch computes only the rows it changes. Keyed stores receive
just those rows, while file-based tables rewrite the affected date partitions. Every sink is idempotent, so a query
resumes from its checkpoint without losing or double-counting rows.

Each function takes streaming DataFrames and returns the started query. If ``every`` is set, the query triggers at that
interval until stopped; otherwise it processes the available data and terminates.
"""
