"""Predefined queries over a data directory.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write
output also accept `out_dir`, which defaults to a new directory under spark.checkpoint.dir.

Each module has a NAME_sql counterpart with reference implementations in plain DuckDB SQL, written
for clarity rather than scale. The tests compare their results.
"""
