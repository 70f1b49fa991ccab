"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that also write models or reports take ``output_dir``. If it is omitted, a new directory under
``spark.checkpoint.dir`` is used and its path is logged.
"""
