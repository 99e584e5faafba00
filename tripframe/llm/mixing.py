"""Mix data sources to target weights by capped water-filling, using only DataFrame functions.

Each source is allocated a share of the word budget in proportion to its weight, capped at
`max_epochs` times its size. The excess from capped sources is redistributed to the others, also by
weight. A source allocated 2.4 epochs contributes every document twice, plus a seeded sample of
documents covering 40% of its words.

Only document sizes are shuffled. The plan has one row per source and scales to any number of
sources. Window partitions hold at most about sqrt(n) rows for a source with n documents.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripframe.llm.rows import unwrap_rows, wrap_rows
from tripframe.scaling.joins import join_lookups, merge_join, build_aggregate_lookup
from tripframe.scaling.workspace import snapshot

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# monotonically_increasing_id stores the row index within a partition in this many low bits.
_POSITION_BITS = 33


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources default to `others`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit(float(others))
        for name, value in weights.items():
            weight = when(col("source") == name, float(value)).otherwise(weight)
        return sources.withColumn("weight", weight)

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(col("source").asc_nulls_last())
        indexed = snapshot(ordered.withColumn("serial", monotonically_increasing_id()))
        partition_id = shiftright("serial", _POSITION_BITS).cast("int")
        counts = dict(indexed.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
        )
        start_indices = lit([offset % len(weights) for offset in offsets])
        index = (
            start_indices[partition_id] + col("serial") % 2**_POSITION_BITS
        ) % len(weights)
        weight = lit([float(value) for value in weights])[index.cast("int")]
        return indexed.withColumn("weight", weight).drop("serial")

    return add_weights


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `repeats`.

    Targets sum to `budget_share` of the total word count, or to the sum of the caps if that is
    lower. Each source's sampled word count is within half a document of its target and does not
    depend on partitioning. Null is treated as a separate source, and sources without a positive
    weight contribute nothing. Null and empty texts have size 0 and are sampled like any other row.
    Duplicate rows are counted separately, and rows with the same id and size are sampled together.
    Added columns overwrite existing columns of the same name.
    """
    sized = wrap_rows(
        documents,
        id=col(id_column),
        # Wrap the source in a struct to make the join key null-safe.
        pool=struct(col(source_column).alias("source")),
        size=word_count(col(text_column)),
    ).withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "id", "size"), 11) / 2.0**53
    )
    draws = snapshot(sized.select("pool", "size", "draw"))
    sources = draws.groupBy("pool").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("bands")
    )
    weighted = weigh(snapshot(sources.withColumn("source", col("pool.source"))))
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocate_source_targets(weighted, budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )
    plan = merge_join(targets, _sampling_cutoffs(draws, targets), ["pool"], "left")
    plan = plan.select("pool", "source_size", "target", "epochs", "last_draw")
    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    planned = join_lookups(
        sized, build_aggregate_lookup(plan, ["pool"]), sized_by=draws
    )
    planned = planned.withColumn("repeats", col("epochs") + is_sampled.cast("long"))
    return unwrap_rows(planned, "size", "source_size", "target", "repeats")


def repeat_rows(planned: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `repeats` copies, numbered by `epoch`."""
    epochs = when(col("repeats") > 0, sequence(lit(0), col("repeats") - 1))
    return planned.withColumn("epoch", explode(epochs))


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` word count, computed from its `source_size` and `weight`.

    Each iteration caps the sources that are saturated at the current water level, then raises the
    level to redistribute the remaining budget. Iteration stops when no new source is capped.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            return sources.withColumn("target", least(weight * level, cap))
        level = (budget_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's sampling threshold, `last_draw`, that best fills its fractional epoch.

    Sizes are first aggregated into buckets (`band`) by draw. Only the bucket containing the cutoff
    needs a running total over individual draws.
    """
    remainder = (col("target") - col("epochs") * col("source_size")).alias("owed")
    partial_sources = targets.select("pool", "bands", remainder).where(col("owed") > 0)
    bucketed = join_lookups(
        draws, build_aggregate_lookup(partial_sources, ["pool"]), how="inner"
    )
    bucketed = bucketed.withColumn("band", floor(col("draw") * col("bands")))
    bucket_window = Window.partitionBy("pool").orderBy("band")
    cutoff_buckets = (
        bucketed.groupBy("pool", "band", "owed")
        .agg(F.sum("size").alias("words"), F.max("draw").alias("highest"))
        .withColumn(
            "left", col("owed") - F.sum("words").over(bucket_window) + col("words")
        )
        .withColumn("draw_before", lag("highest").over(bucket_window))
        .where((col("left") > 0) & (col("left") <= col("words")))
        .select("pool", "band", "left", "draw_before")
    )
    draw_window = Window.partitionBy("pool").orderBy("draw")
    reduces_error = F.sum("words").over(draw_window) - col("words") / 2 <= col("left")
    return (
        join_lookups(
            bucketed,
            build_aggregate_lookup(cutoff_buckets, ["pool", "band"]),
            how="inner",
        )
        .groupBy("pool", "draw", "left", "draw_before")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "taken", when(reduces_error, col("draw")).otherwise(col("draw_before"))
        )
        .groupBy("pool")
        .agg(F.max("taken").alias("last_draw"))
    )
