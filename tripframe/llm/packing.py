"""Bin-pack chunks into as few training sequences as possible with an island genetic algorithm.

Chunks are randomly partitioned into shards of bounded size. Each shard has the same length
distribution as the corpus, so it packs about as efficiently as the full dataset. Several islands
evolve packings for each shard in separate tasks. Between epochs, a shuffle migrates each island's
best packing to the next island. The search uses only lengths; token ids are shuffled once, when the
sequences are assembled.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripframe.llm.bin_evolution import Island
from tripframe.llm.rows import unwrap_rows, wrap_rows
from tripframe.llm.tiles import by_tile, salt_bucket
from tripframe.scaling.hot_keys import explode_salts
from tripframe.scaling.joins import merge_join
from tripframe.scaling.limits import SHUFFLE_PARTITIONS
from tripframe.scaling.picks import first_per_key
from tripframe.scaling.workspace import snapshot

_POPULATION_SCHEMA = (
    "shard int, island int, lengths array<int>, packings array<array<int>>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings: `islands` per shard, `population` per island and `children` per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack chunks by `length`, adding a `sequence_id` and a contiguous `offset` in that sequence.

    No shard uses more sequences than best-fit decreasing would. A chunk gets its own sequence if
    its length is null, non-positive, or at least `capacity`. Duplicate rows are assigned
    separately. Added columns overwrite existing columns of the same name.
    """
    keyed, assignments = _plan(chunks, capacity, config)
    assigned = merge_join(
        keyed.drop("shard"), assignments.drop("shard"), ["key"], "left"
    )
    output_columns = {
        "sequence_id": coalesce("sequence_id", "key"),
        "offset": zeroifnull("offset"),
    }
    return unwrap_rows(assigned.withColumns(output_columns), *output_columns)


def assemble_sequences(
    assigned: DataFrame, id_column: str = "doc_id", *partition_columns: str
) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids`, `length` and chunks (`pieces`).

    Chunk offsets mark where attention should be reset. If the input is already partitioned by
    columns that are constant within a sequence, pass them as `partition_columns` to skip a shuffle.
    """
    chunks = sort_array(
        collect_list(struct(_chunk_struct(id_column).alias("piece"), "ids"))
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        assigned.groupBy(*partition_columns, "sequence_id")
        .agg(chunks.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            "length",
            col("parts.piece").alias("pieces"),
        )
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = 2048,
    config: EvolutionConfig = EvolutionConfig(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack the output of `chunk_documents` into training sequences.

    Equivalent to `assign_chunks_to_sequences` followed by `assemble_sequences`, but cheaper. The
    input is evaluated once. Token ids are shuffled once, by shard, except for chunks that get their
    own sequence, which are not shuffled at all. Empty input produces no sequences.
    """
    projected = chunks.select(id_column, "piece", "length", "ids")
    keyed, assignments = _plan(projected, capacity, config)
    rows = keyed.select("row.*", "key", "shard")
    is_packable = col("shard").isNotNull()
    join_sides = [
        side.repartitionById(SHUFFLE_PARTITIONS.of(chunks), "shard")
        for side in (rows.where(is_packable), assignments)
    ]
    packed = assemble_sequences(
        merge_join(*join_sides, ["shard", "key"]), id_column, "shard"
    )
    standalone = rows.where(~is_packable).withColumn("offset", lit(0).cast("long"))
    return packed.union(
        standalone.select("key", "ids", "length", array(_chunk_struct(id_column)))
    )


def _chunk_struct(id_column: str) -> Column:
    return struct("offset", "length", id_column, "piece")


def _plan(
    chunks: DataFrame, capacity: int, config: EvolutionConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized chunks with `key` and `shard`, and the sharded ones' assignments."""
    keyed = snapshot(
        wrap_rows(chunks, key=monotonically_increasing_id(), length=col("length"))
    )
    is_packable = col("length").between(1, capacity - 1)
    num_shards = max(ceil(keyed.where(is_packable).count() / config.shard_pieces), 1)
    shard = when(is_packable, salt_bucket("key", lit(num_shards)).cast("int"))
    keyed = keyed.withColumn("shard", shard)
    item = struct("key", col("length").cast("int").alias("length"))
    items = sort_array(collect_list(item)).alias("items")
    shards = snapshot(keyed.where(is_packable).groupBy("shard").agg(items))
    sequence_window = Window.partitionBy("shard", "bin").orderBy("item.key")
    return keyed, (
        merge_join(shards, _select_best_packings(shards, capacity, config), ["shard"])
        .select("shard", inline(arrays_zip("items", "packing")).alias("item", "bin"))
        .select(
            "shard",
            "item.key",
            F.min("item.key").over(sequence_window).alias("sequence_id"),
            (F.sum("item.length").over(sequence_window) - col("item.length")).alias(
                "offset"
            ),
        )
    )


def _select_best_packings(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return each shard's lowest-cost `packing` across islands."""

    def evolve_islands(islands: DataFrame, epoch: int) -> DataFrame:
        return by_tile(islands, "shard", "island").applyInArrow(
            lambda group: _run_epoch(group, capacity, config, epoch), _POPULATION_SCHEMA
        )

    islands = shards.select(
        "shard",
        explode_salts(lit(config.islands)).alias("island"),
        col("items.length").alias("lengths"),
        array().cast("array<array<int>>").alias("packings"),
    )
    islands = evolve_islands(islands, 0)
    for epoch in range(1, config.epochs):
        next_island = ((col("island") + 1) % config.islands).alias("island")
        migrant = struct(next_island, F.slice("packings", 1, 1).alias("packings"))
        populations = inline(array(struct("island", "packings"), migrant))
        islands = evolve_islands(islands.select("shard", "lengths", populations), epoch)
    best_per_island = islands.select(
        "shard", "cost", "island", col("packings")[0].alias("packing")
    )
    return first_per_key(best_per_island, ["shard"], ["cost", "island"]).select(
        "shard", "packing"
    )


def _run_epoch(
    group: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve an island's population and its migrant for one epoch, initializing it if empty."""
    shard_id = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy()
    island = Island(lengths, capacity, (config.seed, shard_id, island_id, epoch))
    packings = [
        packing.values.to_numpy() for row in group["packings"] for packing in row
    ]
    if not packings:
        packings = [island.first_packing(i == 0) for i in range(config.population)]
    packings = island.evolve(packings, config.population, config.children)
    offsets = np.arange(len(packings) + 1, dtype=np.int32) * len(lengths)
    packings_array = pa.ListArray.from_arrays(offsets, np.concatenate(packings))
    return (
        group.select(["shard", "island", "lengths"])
        .slice(0, 1)
        .append_column(
            "packings", pa.ListArray.from_arrays([0, len(packings)], packings_array)
        )
        .append_column("cost", pa.array([island.cost(packings[0])]))
    )
