"""Named jobs over a data folder.

Each function takes ``(spark, base)``, where ``base`` holds the stored
tables as ``<name>.parquet``, and returns the job's result DataFrame.
"""
