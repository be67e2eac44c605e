"""Reports over the loader's own tables: process log, job messages, step ledger and postings.

Each public report takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants beside them state the same result in plain SQL over the
tables as views, and the test suite checks the two against each other.
"""
