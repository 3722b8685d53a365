"""End-to-end jobs: each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Jobs whose
definition includes storing output write it under the session's shared folder
(``spark.checkpoint.dir``) and return what was stored.
"""
