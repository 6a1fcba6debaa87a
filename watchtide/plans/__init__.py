"""End-to-end jobs over a dataset directory. Each takes ``(spark, data_dir)`` and returns its result.

Plans treat the dataset's tables as read-only and write any output to a new directory under
``spark.checkpoint.dir``. Default dates are defined in ``timeline``. Each ``*_sql`` module is a DuckDB SQL
reference implementation of the corresponding plan module, and the tests compare the results of the two.
"""
