"""End-to-end analyses over a directory of Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns its result as a DataFrame. Plans that publish
output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding plan module, written
for clarity rather than scale. The tests compare the results of the two.
"""
