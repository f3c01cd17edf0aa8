"""Named jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
"""
