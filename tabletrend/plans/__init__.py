"""Job entry points. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The transformations are implemented in the other packages and accept
DataFrames from any source.
"""
