"""End-to-end jobs over named tables.

Each module pairs DataFrame-level plans with entry points of the form
``name(spark, root)`` that read the Parquet tables kept under ``root`` and
return the job's result as a lazy DataFrame.  Where a job's result can be
stated in SQL, the module carries that SQL as a constant, used as an
independent check.
"""
