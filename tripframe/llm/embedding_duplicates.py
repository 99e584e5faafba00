"""Find near-duplicate embeddings with spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is decoded to the filters it passes,
and only vectors that share a filter with another are shuffled again for exact cosine verification.
Large filter buckets are split into tiles. Pairs are never materialized as rows: each tile returns
one row per vector, with a link count and a single edge that preserves its connected component.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tripframe.graphs.components import connected_components
from tripframe.llm.batches import as_matrix
from tripframe.llm.product_codes import (
    ProductCodeDecoder,
    ProductCodes,
    VectorSample,
    fit_codes,
)
from tripframe.llm.rows import hash128
from tripframe.llm.tiles import by_tile, lowest_reachable, salt_bucket
from tripframe.scaling.hot_keys import explode_salts
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.workspace import snapshot

_DECODE_BATCH_SIZE = 512


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    codes: ProductCodes | None = None,
    sample_rows: int = 2000,
    tile_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns each row's id, `n_links` (the number of other rows directly linked to it),
    `component_id` (the lowest id in its connected component) and `kept` (whether that is the row's
    own id). There are no false positives; `codes` controls the small false negative rate. Without a
    label column, all vectors are compared.

    If `codes` is not given, `fit_codes` sizes the codes from the table's row count and a seeded
    sample of at most `sample_rows` rows. Every row is then decoded and joined.

    Rows with a null id or label are never linked, nor are vectors that are null, empty or all zero,
    or that contain a null or non-finite component. Vectors of different lengths are never linked.
    Duplicate rows are all returned and link to each other. Other columns are ignored.
    """
    input_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        col(vector_column).alias("vector"),
    )
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_finite_vector(col("vector"))
        & exists("vector", lambda x: x != 0)
    )
    codes = codes or fit_codes(
        *_sample_vectors(input_df.where(is_valid), sample_rows), min_cosine
    )
    digest = hash128("label", "vector")
    distinct_df = (
        input_df.where(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"digest": digest, "key": monotonically_increasing_id()})
    )
    decoded_schema = StructType(
        [*distinct_df.schema, StructField("filters", ArrayType(LongType()))]
    )
    vectors_df = snapshot(
        distinct_df.mapInArrow(partial(_decode, codes), decoded_schema)
    )

    verified_df = snapshot(
        _build_tiles(vectors_df, tile_rows).applyInArrow(
            lambda tile: _verify_tile(tile, min_cosine),
            "key long, links long, id long, root long",
        )
    )
    link_counts_df = verified_df.groupBy("key").agg(F.sum("links").alias("links"))
    roots_df = connected_components(verified_df.select("id", "root")).toDF(
        "first_id", "root"
    )
    with_counts_df = merge_join(vectors_df, link_counts_df, ["key"], "left")
    components_df = merge_join(with_counts_df, roots_df, ["first_id"], "left").select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("root", "first_id").alias("root"),
    )
    row_digests_df = snapshot(
        input_df.select("id", when(is_valid, digest).alias("digest"))
    )
    component_id = coalesce("root", "id")
    return join_lookups(
        row_digests_df, Lookup(snapshot(components_df), ["digest"])
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _sample_vectors(df: DataFrame, max_rows: int) -> tuple[list[VectorSample], float]:
    """Sample up to `max_rows` rows; return the distinct vectors by length and the sample fraction."""
    sample_df = df.orderBy(xxhash64("id", "vector")).limit(max_rows)
    distinct_table = (
        sample_df.select(xxhash64("label").alias("label"), "vector")
        .distinct()
        .toArrow()
    )
    lengths = pc.list_value_length(distinct_table["vector"]).to_numpy()
    length_groups = [
        distinct_table.filter(lengths == length) for length in np.unique(lengths)
    ]
    samples = [
        VectorSample(_rescale(group["vector"]), group["label"].to_numpy())
        for group in length_groups
    ]
    return samples, max_rows / max(df.count(), max_rows)


def _rescale(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled by powers of two so squares cannot overflow."""
    matrix = as_matrix(vectors, len(vectors[0])).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _decode(
    codes: ProductCodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_decoder = cache(partial(ProductCodeDecoder, codes))
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths).tolist():
            length_group = batch.filter(lengths == length)
            for start in range(0, len(length_group), _DECODE_BATCH_SIZE):
                chunk = length_group.slice(start, _DECODE_BATCH_SIZE)
                row_indices, filters = get_decoder(length).filters(
                    _rescale(chunk["vector"])
                )
                offsets = row_indices.searchsorted(np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                yield chunk.append_column(
                    "filters", pa.ListArray.from_arrays(offsets, filters)
                )


def _build_tiles(vectors_df: DataFrame, tile_rows: int) -> GroupedData:
    """Join the vectors on their filters and group them into tiles, one per slice pair of a `bucket`.

    A bucket is keyed by label, vector length and filter. Buckets with identical members are
    deduplicated, so a small group of near-duplicates is verified once instead of once per code.
    """
    with_length_df = vectors_df.withColumn("length", size("vector"))
    exploded_df = with_length_df.select(
        "key", "label", "length", explode("filters").alias("filter")
    )
    postings_df = exploded_df.select(
        "key", xxhash64("label", "length", "filter").alias("bucket")
    )
    buckets_df = snapshot(
        postings_df.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("key")).alias("members"))
        .where(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", ceil(col("size") / tile_rows).alias("slices"))
    )
    assignments_df = (
        join_lookups(postings_df, Lookup(buckets_df, ["bucket"]), how="inner")
        .groupBy("key")
        .agg(collect_list(struct("bucket", "slices")).alias("places"))
    )
    tiled_df = (
        merge_join(with_length_df.drop("filters", "digest"), assignments_df, ["key"])
        .select("*", col("places.bucket").alias("buckets"), inline("places"))
        .withColumn("slice", salt_bucket("key", col("slices")))
        .withColumn("other", explode_salts(col("slices")))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("places", "slices", "other")
    )
    return by_tile(tiled_df, "label", "length", "bucket", "low", "high")


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's count of linked rows and lowest reachable id within the tile."""
    slices, copies, ids = (
        tile[name].to_numpy() for name in ("slice", "copies", "first_id")
    )
    low, high = (tile[side][0].as_py() for side in ("low", "high"))
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    matrix = _rescale(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if low == high:
        adjacency = np.triu(adjacency, 1)

    # Count a pair that shares several buckets only in the lowest one.
    bucket_lists = tile["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    is_lower = buckets < tile["bucket"][0].as_py()
    lower_buckets, column_indices = np.unique(buckets[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(lower_buckets)), np.float32)
    membership[
        bucket_lists.value_parent_indices().to_numpy()[is_lower], column_indices
    ] = 1
    adjacency &= membership[left] @ membership[right].T == 0

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    left_matches, right_matches = adjacency.nonzero()
    roots = lowest_reachable(ids, left[left_matches], right[right_matches])
    result = pa.table(
        {"key": tile["key"], "links": link_counts, "id": ids, "root": roots}
    )
    return result.filter(link_counts > 0)
