"""Jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the capture and result tables as
``<name>.parquet``.  The functions read what they need with declared
schemas, apply the operators, and select the documented output columns.
Nothing here collects data to the driver except bounded reference tables
and quantile boundaries.
"""
