"""Jobs over the sales tables.

Every public job takes ``(spark, root)``, where ``root`` is the folder holding one
Parquet file per raw table, and returns a DataFrame.
"""
