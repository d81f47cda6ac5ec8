"""Reports and batch jobs as functions of ``(spark, tables_root, ...)``.

``tables_root`` is a folder holding the input tables as
``<name>.parquet``; every function reads the tables it needs from there and
returns a lazy DataFrame (jobs that must persist a table write it under the
session's shared work folder and return the table read back).
"""
