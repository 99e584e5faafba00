"""Align two tokenizers over a corpus, to transfer embeddings or labels from one to the other.

The corpus is deduplicated on the full text, so each distinct text is tokenized and aligned once
(see `token_links`). Its links are stored and weighted by the text's number of copies. Per-text
metrics are joined back to the input rows on a SHA-256 digest, so no text is shuffled twice.

Duplicates are pre-aggregated before the first shuffle and salted in the final join. The most
frequent id pairs are broadcast, up to a fixed limit, and only the remaining links are shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    try_validate_utf8,
    unhex,
    when,
)

from tripframe.llm.batches import BATCH_BYTES, limit_batch_bytes, rebatch_by_bytes
from tripframe.llm.rows import top_k_by_count
from tripframe.llm.token_links import ID_BITS, TokenAligner, TokenizerPair
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.workspace import snapshot

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = """
    n_a long, n_b long, n_groups long, n_links long, groups string,
    links array<struct<pair:long,times:int>>, digest binary, copies long
"""


class Alignment(NamedTuple):
    """The alignment of tokenizers A and B over a corpus.

    - documents: one row per input row, with its id, token counts `n_a` and `n_b`, `n_groups`,
      `n_links`, `n_best` (the number of links whose pair is marked `is_best`), `count_sum` (the sum
      of its links' pair counts) and `groups`.
    - pairs: one row per linked `a_id` and `b_id`, with the link `count` and `is_best`, which marks
      the most frequent pair for that `b_id`, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    *,
    store_groups: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Alignment:
    """Align each text without truncation, with a leading space and no special tokens.

    Special-token strings are treated as plain text. A text that is null or empty, or whose bytes
    either tokenization fails to reproduce, gets zero counts and empty groups (""). Duplicate rows
    and rows with null ids are all counted and preserved in the output. Other columns are ignored.

    `groups` has the format "a1,a2|b1;a3|b2,b3", which is longer than the text; `store_groups` can
    shrink it before it is stored and shuffled. `broadcast_pairs` does not affect the result.
    """
    text = coalesce(try_validate_utf8(col(text_column)), lit("")).alias("text")
    rows = documents.select(col(id_column).alias("id"), text)
    digest = unhex(sha2("text", 256))
    distinct = (
        rows.groupBy("text")
        .agg(count("*").alias("copies"))
        .withColumn("digest", digest)
    )
    aligned = snapshot(
        _aligned(distinct, tokenizers).withColumns(
            {
                "groups": store_groups(col("groups")),
                "key": monotonically_increasing_id(),
            }
        )
    )

    links = aligned.select("key", "copies", inline("links"))
    pair_counts = links.groupBy("pair").agg(
        F.sum(col("times") * col("copies")).alias("count")
    )
    b_id = col("pair").bitwiseAND(2**ID_BITS - 1).cast("int")
    # Each window partition is bounded by A's vocabulary size.
    is_best = col("count") == F.max("count").over(Window.partitionBy(b_id))
    pairs = snapshot(pair_counts.withColumn("is_best", is_best))

    score_aggs = {
        "n_best": F.sum(when(col("is_best"), col("times"))),
        "count_sum": F.sum(col("times") * col("count")),
    }
    scores = _join_pair_counts(links, pairs, broadcast_pairs).groupBy("key")
    scores = scores.agg(*[expr.alias(name) for name, expr in score_aggs.items()])
    text_metrics = merge_join(aligned, scores, ["key"], "left").fillna(
        0, list(score_aggs)
    )
    output_columns = [*_SIZES, *score_aggs, "groups"]
    doc_digests = snapshot(rows.select("id", digest.alias("digest")))
    doc_metrics = join_lookups(
        doc_digests, Lookup(text_metrics.select("digest", *output_columns), ["digest"])
    )
    a_id = shiftright("pair", ID_BITS).cast("int")
    return Alignment(
        doc_metrics.select(col("id").alias(id_column), *output_columns),
        pairs.select(a_id.alias("a_id"), b_id.alias("b_id"), "count", "is_best"),
    )


def _aligned(distinct: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Apply `TokenAligner.align` to each `text`, passing through `digest` and `copies`."""
    # Fail fast on the driver for unsupported tokenizers, rather than in every task.
    TokenAligner(tokenizers, {})
    broadcast_state = distinct.sparkSession.sparkContext.broadcast((*tokenizers, {}))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *tokenizer_files, cache = broadcast_state.value
        aligner = TokenAligner(TokenizerPair(*tokenizer_files), cache)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES // 4):
            aligned = aligner.align(batch["text"]).append_column(
                "digest", batch["digest"]
            )
            yield aligned.append_column("copies", batch["copies"])

    limit_batch_bytes(distinct.sparkSession)
    return distinct.mapInArrow(align_batches, _ALIGNED)


def _join_pair_counts(
    links: DataFrame, pairs: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Join each link to its pair's columns, broadcasting the most frequent pairs to limit skew.

    No shuffled pair accounts for more than 1 / `broadcast_limit` of all links.
    """
    if pairs.count() <= broadcast_limit:
        return links.join(broadcast(pairs), "pair")
    hot_pairs = broadcast(snapshot(top_k_by_count(pairs, "pair", broadcast_limit)))
    rare_links = merge_join(links.join(hot_pairs, "pair", "left_anti"), pairs, ["pair"])
    return links.join(hot_pairs, "pair").union(rare_links)
