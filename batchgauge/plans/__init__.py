"""The plant's batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs write their tables under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
