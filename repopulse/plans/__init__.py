"""Batch jobs over the stored tables.

Each ``run_*`` function takes a session and the folder holding the tables and
returns the job's result as a DataFrame.  Where a job's result can be stated in
SQL, the module keeps that SQL beside it as a constant, written for DuckDB over
the same tables registered as views under their names; the tests compare the two.
"""
