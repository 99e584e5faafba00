"""Many-to-one joins that broadcast lookups measured as small, and otherwise salt hot keys.

Adaptive execution cannot split a skewed join whose other side is an aggregate on the join keys,
which is true of nearly every lookup here.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    width_bucket,
)
from pyspark.sql.types import DateType, TimestampNTZType

from tripframe.scaling.hot_keys import (
    SALT_BUCKETS_PER_PARTITION,
    explode_salts,
    find_hot_keys,
    estimate_key_counts,
    salt_bucket_count,
    join_key_stats,
    hash_salt,
    cast_keys_like,
)
from tripframe.scaling.limits import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    LITERAL_LIST_ROWS,
    SHUFFLE_PARTITIONS,
)
from tripframe.scaling.workspace import materialize

# Adaptive execution does not coalesce explicit partitions, so small inputs get fewer up front.
_MIN_ROWS_PER_TASK = 10_000

# Filters the rows of a DataFrame without changing its columns.
RowFilter = Callable[[DataFrame], DataFrame]


class Lookup(NamedTuple):
    """A table with at most one row per key. Set `small` from `fits_broadcast` only."""

    table: DataFrame
    keys: Sequence[str]
    small: bool = False


def fits_broadcast(table: DataFrame) -> bool:
    """Measure the table and return whether it is small enough to broadcast."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES.of(table)


def build_aggregate_lookup(aggregated: DataFrame, keys: Sequence[str]) -> Lookup:
    """Materialize and measure an expensive aggregate that is usually, but not always, small."""
    table = materialize(aggregated)
    return Lookup(table, keys, fits_broadcast(table))


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two inputs that both grow with the data, regardless of size estimates."""
    return left.join(right.hint("merge"), list(keys), how)


def aggregate_for_join(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate by `key` in preparation for a sort-merge join that is skewed on that key.

    The key is recomputed as an aggregate to force a new shuffle for the join. Without that
    shuffle, adaptive execution cannot split a hot key's partition.
    """
    grouped = df.groupBy(col(key).alias("grouped_by"))
    return grouped.agg(F.max(key).alias(key), *aggs).drop("grouped_by")


def build_semi_join_filter(df: DataFrame, column: str) -> RowFilter:
    """Build a filter that limits a large history table to the `column` values present in `df`.

    A short list of values becomes an IN predicate. A longer one is covered by a few range
    predicates to allow file skipping, followed by a semi-join to remove false positives.
    """
    values = df.select(column).dropna().distinct()
    limit = LITERAL_LIST_ROWS.of(df)
    # Collect the values as strings, since Spark would treat a Python datetime as an instant. The
    # comparison casts them back, so predicate pushdown still applies.
    literals = values.select(col(column).cast("string")).take(limit + 1)
    if len(literals) <= limit:
        return lambda history: history.where(
            col(column).isin([text for (text,) in literals])
        )

    values = materialize(values)
    bounds = [agg_fn(column).cast("string") for agg_fn in (F.min, F.max)]
    ranges = values.groupBy(_range_bucket(values, column, limit)).agg(*bounds).collect()
    is_in_range = reduce(
        or_, [col(column).between(low, high) for _, low, high in ranges]
    )
    filter_keys = values.hint("broadcast" if fits_broadcast(values) else "merge")
    return lambda history: (
        history.where(is_in_range)
        .join(filter_keys, column, "left_semi")
        .select(*history.columns)
    )


def _range_bucket(values: DataFrame, column: str, num_buckets: int) -> Column:
    """Return the equal-width bucket of a number, date or timestamp; null for non-numeric text."""
    if isinstance(values.schema[column].dataType, DateType | TimestampNTZType):
        numeric = col(column).cast("timestamp").cast("double")
    else:
        numeric = col(column).try_cast("double")
    bounds = values.agg(F.min(numeric), F.max(numeric)).first()
    return width_bucket(
        numeric, *[lit(x).cast("double") for x in bounds], lit(num_buckets)
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup to `df`, replacing existing non-key columns of the same name.

    `how` is "left" or "inner". If given, `sized_by` is used for hot-key detection: a DataFrame with
    the same keys that is cheaper to read than `df`, such as its source before deduplication.
    Large lookups that share a join key are scanned for skew too, so materialize expensive ones.
    """
    lookup_cols = [
        name for table, keys, _ in lookups for name in table.columns if name not in keys
    ]
    joined = base = df.drop(*lookup_cols)
    if large_lookups := [lookup for lookup in lookups if not lookup.small]:
        joined = _join_large_lookups(
            base, large_lookups, how, df if sized_by is None else sized_by
        )
    for table, keys, is_small in lookups:
        if is_small:
            joined = joined.join(broadcast(table), list(keys), how)
    return joined.select(*base.columns, *lookup_cols)


def drop_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `existing` (an anti-join).

    The overlap is computed from the key columns alone. If it is small, full rows are not shuffled.
    """
    incoming_keys, existing_keys = (
        side.select(*keys).distinct() for side in (df, existing)
    )
    overlap = merge_join(incoming_keys, existing_keys, keys).withColumn(
        "is_known", lit(True)
    )
    flagged = join_lookups(df, build_aggregate_lookup(overlap, keys))
    return flagged.where(col("is_known").isNull()).drop("is_known")


def _join_large_lookups(
    df: DataFrame, lookups: Sequence[Lookup], how: str, sized_by: DataFrame
) -> DataFrame:
    shared_keys = [
        key for key in lookups[0].keys if all(key in other.keys for other in lookups)
    ]
    if len(lookups) > 1 and shared_keys:
        sides = [
            side.select(*shared_keys)
            for side in (sized_by, *(x.table for x in lookups))
        ]
        counts = estimate_key_counts(reduce(DataFrame.union, sides), shared_keys)
        max_rows, total_rows = (
            counts.agg(F.max("key_rows"), F.sum("key_rows")).fillna(0).first()
        )
        if max_rows <= HOT_KEY_ROWS.of(df):
            return _join_copartitioned(df, lookups, how, shared_keys, total_rows)

    hot_keys = find_hot_keys(sized_by, *[lookup.keys for lookup in lookups])
    joined = df
    # Join narrow lookups first so that columns from wide lookups pass through fewer shuffles.
    for table, keys, _ in sorted(lookups, key=lambda lookup: len(lookup.table.columns)):
        joined = salted_join(joined, table, keys, how, hot_keys, df.columns)
    return joined


def _join_copartitioned(
    df: DataFrame,
    lookups: Sequence[Lookup],
    how: str,
    shared_keys: Sequence[str],
    num_rows: float,
) -> DataFrame:
    """Co-partition on the keys shared by all lookups so that `df` is shuffled only once.

    Spark skips the join shuffle when both sides are partitioned by one of the join keys.
    """
    num_partitions = min(
        SHUFFLE_PARTITIONS.of(df), int(num_rows // _MIN_ROWS_PER_TASK) + 1
    )
    partition_id = pmod(F.hash(*shared_keys), lit(num_partitions))

    def copartition(side: DataFrame) -> DataFrame:
        with_partition_id = cast_keys_like(side, df, shared_keys).withColumn(
            "place", partition_id
        )
        return with_partition_id.repartitionById(num_partitions, "place")

    joined = copartition(df)
    for table, keys, _ in lookups:
        joined = merge_join(joined, copartition(table), [*keys, "place"], how)
    return joined.drop("place")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join with the keys from `find_hot_keys` salted, replicating their lookup rows per bucket."""
    if hot_keys is None:
        return merge_join(df, table, keys, how)
    buckets = salt_bucket_count(
        df, "key_rows", HOT_KEY_ROWS.of(df) / SALT_BUCKETS_PER_PARTITION
    )
    salted = join_key_stats(df, keys, hot_keys).withColumn(
        "lane", hash_salt(buckets, *salt_cols)
    )
    table = cast_keys_like(table, df, keys)
    replicated = join_key_stats(table, keys, hot_keys).withColumn(
        "lane", explode_salts(buckets)
    )
    joined = merge_join(
        salted.drop("key_rows"), replicated.drop("key_rows"), [*keys, "lane"], how
    )
    return joined.drop("lane")
