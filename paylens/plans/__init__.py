"""Runnable queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the landing tables as Parquet
(``payments.parquet``, ``txn_lines.parquet``, ``txn_messages.parquet``).
"""
