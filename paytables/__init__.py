"""Card-payment tables on Spark.

Reports, reporting views, batch row changes, schema migration, key and link
checks with orphan repair, profiling, sketches and streaming rollups over a
star of payments, companies, cards and card users.  Every job is a chain of
DataFrame transformations; Spark plans, shuffles and spills the work.
"""

__all__ = ["contracts", "session"]
