"""Jobs: each reads a folder of Parquet tables and returns (or stores) a result.

Every job takes ``(spark, tables_dir, ...)``; ``tables_dir`` holds one
``<name>.parquet`` per input table.  Jobs that store tables write them under
the shared ``spark.checkpoint.dir`` folder (or a path the caller gives) and
return the stored table.
"""
