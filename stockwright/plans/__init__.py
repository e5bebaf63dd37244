"""Batch jobs. Each takes a SparkSession and its input table directory, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that can be expressed in SQL have a reference query in
``sql/<job>.sql``, and the tests compare the two results.
"""
