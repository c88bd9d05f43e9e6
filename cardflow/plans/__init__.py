"""Jobs: each function reads the input tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``. Jobs that write (lakes, exports, stream state)
write under the session's shared checkpoint folder and return what they wrote.
"""
