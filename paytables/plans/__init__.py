"""Jobs over the payment tables: reports, views, checks, loads and changes.

Each job is a function of DataFrames returning a DataFrame, plus a runner of
the same name prefixed ``run_`` that reads the tables from a folder and takes
(spark, root).
"""
