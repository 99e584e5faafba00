"""Select rows or values per key, reducing the data before it is shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from tripframe.scaling import sequences
from tripframe.scaling.workspace import snapshot


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return each key's full row with the lowest `order_by`, plus any per-key aggregates."""
    return _select_row_per_key(rows, keys, order_by, min_by, aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return each key's full row with the highest `order_by`, plus any per-key aggregates."""
    return _select_row_per_key(rows, keys, order_by, max_by, aggs)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    payload = struct(*[name for name in rows.columns if name not in keys])
    exprs = [agg.alias(name) for name, agg in aggs.items()]
    result = rows.groupBy(*keys).agg(
        selector(payload, struct(*order_by)).alias("picked"), *exprs
    )
    return result.select(*keys, "picked.*", *aggs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition first, so a hot key sends only `n`
    rows per partition into the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def median_per_key(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    /,
    **aggs: Column,
) -> DataFrame:
    """Compute the exact `median` per key, plus any aggregates over the histogram.

    The histogram has one row per key and value, with the frequency in `weight_col`. Only those rows
    are sorted, using range partitions if a key has too many distinct values for one task. An even
    count gives the mean of the middle two. Null values are ignored, but null keys form a group.
    """
    histogram = snapshot(histogram)
    weight = when(col(value_col).isNotNull() & (col(weight_col) > 0), col(weight_col))
    df = sequences.prepare_ordered_rows(histogram, keys, [value_col], histogram)
    df = sequences.aggregate_preceding(
        df, keys, [value_col], weight_below=sequences.total(weight)
    )
    df = sequences.aggregate_following(
        df, keys, [value_col], weight_above=sequences.total(weight)
    )
    # A middle value has at most half of the weight on either side.
    middle = when(
        F.abs(col("weight_below") - col("weight_above")) <= weight, col(value_col)
    )
    median = ((F.min(middle) + F.max(middle)) / 2).alias("median")
    return df.groupBy(*keys).agg(
        median, *[agg.alias(name) for name, agg in aggs.items()]
    )
