"""Table-level jobs: each reads a folder of input tables and returns a DataFrame.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding the input tables as ``root/<name>.parquet``. Jobs that publish tables
write them under the session's shared checkpoint folder (see ``workspace``)
and return what they read back.
"""
