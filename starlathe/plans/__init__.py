"""Named jobs and analyses, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder that holds the input tables as ``<name>.parquet``.
"""
