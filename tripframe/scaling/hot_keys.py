"""Detect keys with too many rows for one task, and distribute their rows across salt buckets.

Classifying a key as hot only affects the execution strategy, never the result.
Salts are hash-based rather than random, so a retried task assigns each row to the same bucket.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripframe.scaling.limits import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from tripframe.scaling.workspace import snapshot

_BYTES_PER_NUMBER = 8
# Sampling this many rows of a key at the hot-key threshold estimates its count to about 10%.
_SAMPLE_ROWS_PER_HOT_KEY = 100
# Using more buckets than partitions evens out the load when several hash to the same partition.
SALT_BUCKETS_PER_PARTITION = 4


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of a key. At worst, a collision marks a non-hot key as hot."""
    return xxhash64(lit(",".join(keys)), *keys)


def cast_keys_like(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the keys to their types in `reference`, since fingerprints depend on the data type."""
    return df.withColumns(
        {key: col(key).cast(reference.schema[key].dataType) for key in keys}
    )


def materialize_key_stats(stats: DataFrame) -> DataFrame | None:
    """Materialize numeric statistics for any number of hot keys, or return None if there are none.

    A small table gets a broadcast hint and a larger one a sort-merge hint. Because the table is
    materialized, adaptive execution can split the skewed partitions of the sort-merge join.
    """
    num_keys = stats.count()
    if not num_keys:
        return None
    is_small = num_keys * len(stats.columns) * _BYTES_PER_NUMBER <= BROADCAST_BYTES.of(
        stats
    )
    return snapshot(stats).hint("broadcast" if is_small else "merge")


def estimate_key_counts(df: DataFrame, *key_sets: Sequence[str]) -> DataFrame:
    """Estimate `key_rows` per key `fingerprint` for each key set. Rare keys may be missing.

    Scans the key columns once and counts only a sample, which keeps the shuffle minimal.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.of(df))
    fingerprints = explode(array(*[fingerprint(keys) for keys in key_sets]))
    return (
        df.select(*dict.fromkeys(chain(*key_sets)))
        .sample(fraction, seed=0)
        .select(fingerprints.alias("fingerprint"))
        .groupBy("fingerprint")
        .agg((count("*") / fraction).alias("key_rows"))
    )


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> DataFrame | None:
    """Return the `estimate_key_counts` rows for hot keys, or None if there are none."""
    hot_keys = estimate_key_counts(df, *key_sets).where(
        col("key_rows") > HOT_KEY_ROWS.of(df)
    )
    return materialize_key_stats(hot_keys)


def join_key_stats(df: DataFrame, keys: Sequence[str], stats: DataFrame) -> DataFrame:
    """Left join the output of `materialize_key_stats`, leaving nulls for unmatched keys."""
    return (
        df.withColumn("fingerprint", fingerprint(keys))
        .join(stats, "fingerprint", "left")
        .drop("fingerprint")
    )


def salt_bucket_count(df: DataFrame, count_col: str, bucket_size: float) -> Column:
    """Return a key's number of salt buckets from its row count in `count_col`, or 1 if null."""
    max_buckets = SALT_BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(df)
    return least(greatest(ceil(col(count_col) / bucket_size), lit(1)), lit(max_buckets))


def hash_salt(num_buckets: Column, *columns: str) -> Column:
    """Return a deterministic salt by hashing the values of `columns`."""
    return when(num_buckets > 1, pmod(xxhash64(*columns), num_buckets)).otherwise(0)


def explode_salts(num_buckets: Column) -> Column:
    """Return a generator column that replicates a row to each of its key's salt buckets."""
    return explode(sequence(lit(0), num_buckets - 1))
