"""Jobs: each reads the tables of a folder and returns one result DataFrame.

Every job takes ``(spark, folder, ...)`` where ``folder`` holds the tables as
``<name>.parquet``; parameters default to the documented defaults. Jobs that
write (stores, ledgers, archives) take a ``workspace`` folder and default to a
fresh folder under the session's ``spark.checkpoint.dir``.
"""
