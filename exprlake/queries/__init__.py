"""Predefined queries: each takes a session and a folder of input tables, and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To keep the output, call
the job in ``exprlake.plans`` or ``exprlake.streaming`` with your own folder.

Each ``*_sql`` module holds DuckDB reference SQL used to test the corresponding query module.
"""
