"""Helpers for passing input columns through an operator, hashing rows and top-k selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add the working columns alongside it."""
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(wrapped_df: DataFrame, *added_columns: str) -> DataFrame:
    """Unpack the `row` struct and append `added_columns`, replacing columns of the same name."""
    replaced_names = {name.lower() for name in added_columns}
    input_columns = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return wrapped_df.select(
        *[col("row")[name].alias(name) for name in input_columns], *added_columns
    )


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible."""
    return struct(
        *[xxhash64(lit(half), *columns).alias(half) for half in ("high", "low")]
    )


def top_k_by_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return up to `k` rows with the highest `count`, breaking ties by ascending key.

    A plain sort and limit would make every partition send `k` rows to a single task. Instead, the
    cutoff comes from a histogram of the counts, which has fewer than sqrt(2 * sum(count)) rows.
    """
    remaining = k
    for count, n_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if n_rows > remaining:
            tied = counts.where(col("count") == count).orderBy(key).limit(remaining)
            return counts.where(col("count") > count).union(tied)
        remaining -= n_rows
    return counts
