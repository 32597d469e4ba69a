"""Warehouse tables and analytic jobs, each a DataFrame plan.

Builders named ``build_*`` take DataFrames and return one.  Functions named
after a job take ``(spark, folder)``, where ``folder`` holds the landed
inputs ``states.parquet``, ``name_lines.parquet`` and ``storm_obs.parquet``,
and return the job's result as a DataFrame.  Constants ending in ``_SQL``
state the same results in plain SQL over tables named ``states``,
``name_lines`` and ``storm_obs``; the tests run them in DuckDB.
"""
