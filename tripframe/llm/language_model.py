"""Train a GRU language model on a corpus and use it to score documents.

Text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The most
frequent words get their own network symbol (see `gru`). Every other word maps to a rare-word class
by its prefix: the network predicts the class, and the word's count determines its probability
within that class. The model therefore assigns a probability to every word in the corpus, plus one
out-of-vocabulary (OOV) word per class.

All training documents are counted, encoded as symbols, and trained on for one epoch. They are
hash-partitioned into stages of doubling size, and each stage into shards of bounded size. Each task
trains the current weights on one shard, and the results are averaged after every stage. Scoring
broadcasts a fixed number of word counts and joins the rest, so the vocabulary size is unbounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tripframe.llm.batches import (
    BATCH_BYTES,
    TokenizedTexts,
    limit_batch_bytes,
    segment_sums,
    split_words,
    rebatch_by_bytes,
)
from tripframe.llm.gru import END, Network, NetworkShape, init_weights
from tripframe.llm.rows import top_k_by_count
from tripframe.scaling.joins import merge_join
from tripframe.scaling.workspace import snapshot

# Words are never empty, so the empty string is safe to use as the EOS token.
EOS_TOKEN = ""

_PSEUDO_COUNT = 0.5
_CLASS_LETTERS = 2
# Small batches use fewer parallel lanes so they still yield about this many gradient updates.
_UPDATES_PER_BATCH = 64
# Score this many batches together so that their longest documents share recurrent time steps.
_BATCHES_PER_SCORING_PASS = 6
# Quantize weights to multiples of this before averaging, so summation order does not matter.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for distributed training.

    Training runs in at least `portions` stages, each twice the size of the previous one. Stages are
    added until the first fits in a single shard. A task trains on at most about `shard_tokens`
    tokens before weights are averaged. A window has up to `lanes` sequences of `steps` tokens each.
    """

    shape: NetworkShape = NetworkShape()
    portions: int = 4
    shard_tokens: int = 2**20
    steps: int = 16
    lanes: int = 512
    learning_rate: float = 0.02
    seed: int = 0


class LanguageModel(NamedTuple):
    """Trained network weights and corpus statistics.

    `counts` holds the `word` and `count` of each distinct training token. `tokens` is the sum of
    those counts and `distinct` is the number of rows. `words` lists the words that have their own
    symbol, and `rare_masses` holds the smoothed total count of each rare-word class.
    """

    shape: NetworkShape
    weights: np.ndarray
    words: list[str]
    rare_masses: np.ndarray
    counts: DataFrame
    tokens: int
    distinct: int


def fit_language_model(
    documents: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train a language model on all rows, including duplicates and rows with null ids.

    Null text is treated as empty. When assigning symbols, frequency ties are broken by code point.
    The result does not depend on input partitioning. With empty input, every word is OOV.
    """
    limit_batch_bytes(documents.sparkSession)
    shape, text = settings.shape, col(text_column)
    # Include the id in the hash so that duplicate texts do not skew a single shard.
    row_hash = xxhash64(lit(settings.seed), col(id_column), text)
    texts = documents.select(text.alias("text"), row_hash.alias("draw"))
    batch_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    counts = snapshot(batch_counts.groupBy("word").agg(F.sum("count").alias("count")))
    top_words = _most_common_words(
        counts.where(col("word") != EOS_TOKEN), shape.words - 1
    )
    words = [EOS_TOKEN, *top_words["word"].to_pylist()]

    prefix = substring("word", 1, _CLASS_LETTERS).cast("binary")
    symbol = when(col("word").isin(words), array_position(lit(words), col("word")) - 1)
    symbol = symbol.otherwise(shape.words + F.crc32(prefix) % shape.rare_classes)
    token_counts, distinct_counts = np.zeros((2, shape.symbols), np.int64)
    for symbol_id, *totals in (
        counts.groupBy(symbol).agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[symbol_id], distinct_counts[symbol_id] = totals
    smoothed_counts = token_counts + _PSEUDO_COUNT * distinct_counts
    smoothed_counts[shape.words :] += _PSEUDO_COUNT
    smoothed_counts[END] = token_counts[END] + _PSEUDO_COUNT

    model = LanguageModel(
        shape=shape,
        weights=init_weights(shape, smoothed_counts, settings.seed),
        words=words,
        rare_masses=smoothed_counts[shape.words :],
        counts=counts,
        tokens=int(token_counts.sum()),
        distinct=int(distinct_counts.sum()),
    )
    return _train(model, texts, settings)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    *,
    broadcast_words: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score` and `score` of each document.

    `n_known` counts the tokens seen in training. `score` is the model's log10 probability of the
    whole text, including EOS. `base_score` is the unigram baseline: the sum of
    log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))). Null text is treated as empty and has
    one token. Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    `broadcast_words` only affects performance.
    """
    shape, weights, words, rare_masses = model[:4]
    top_counts = _most_common_words(model.counts, broadcast_words).combine_chunks()
    top_counts = documents.sparkSession.sparkContext.broadcast(top_counts)
    class_log_norms = -np.log10(np.append(np.ones(shape.words), rare_masses))

    def score_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            vocabulary, token_ids, offsets = _tokenize(batch["text"])
            symbols = _encode_symbols(vocabulary, words, shape)
            indices = pc.index_in(
                vocabulary, top_counts.value["word"].cast(vocabulary.type)
            )
            counts = top_counts.value["count"].take(indices).fill_null(0).to_numpy()
            # Words missing from the broadcast are scored as OOV here and corrected after the join.
            log_counts = np.log10(counts + _PSEUDO_COUNT)
            within_class = np.where(
                symbols < shape.words, 0, log_counts + class_log_norms[symbols]
            )
            missing_indices = np.flatnonzero((counts == 0)[token_ids])
            missing_offsets = missing_indices.searchsorted(offsets).astype(np.int32)
            rows = pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": np.diff(offsets),
                    "logs": segment_sums(log_counts[token_ids], offsets),
                    "score": segment_sums(within_class[token_ids], offsets),
                    "unlisted": pa.ListArray.from_arrays(
                        missing_offsets, vocabulary.take(token_ids[missing_indices])
                    ),
                }
            )
            yield rows, symbols[token_ids]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shape, weights)
        unigram_batches = score_unigrams(batches)
        while batch_group := list(islice(unigram_batches, _BATCHES_PER_SCORING_PASS)):
            record_batches, symbols = zip(*batch_group)
            rows = pa.concat_batches(record_batches)
            offsets = np.append(0, rows["n_tokens"].to_numpy().cumsum())
            network_scores = network.log_likelihoods(
                np.concatenate(symbols), offsets
            ) / np.log(10)
            scores = pa.array(rows["score"].to_numpy() + network_scores)
            yield rows.set_column(rows.schema.get_field_index("score"), "score", scores)

    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, logs double,"
        " score double, unlisted array<string>"
    )
    scored = texts.mapInArrow(score_batches, schema).withColumn(
        "n_unlisted", size("unlisted")
    )
    scored = snapshot(scored.withColumn("key", monotonically_increasing_id()))
    score_delta = log10(col("count") / _PSEUDO_COUNT + 1)
    missing_words = scored.select("key", explode("unlisted").alias("word"))
    corrections = (
        merge_join(missing_words, model.counts, ["word"])
        .groupBy("key")
        .agg(
            count("*").alias("found"),
            F.sum(score_delta).alias("gain"),
            F.sum(when(~col("word").isin(words), score_delta)).alias("rare_gain"),
        )
    )
    log_total = np.log10(model.tokens + _PSEUDO_COUNT * (model.distinct + 1))
    return merge_join(scored.drop("unlisted"), corrections, ["key"], "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (_add_correction("n_tokens", "found") - col("n_unlisted")).alias("n_known"),
        (_add_correction("logs", "gain") - col("n_tokens") * float(log_total)).alias(
            "base_score"
        ),
        _add_correction("score", "rare_gain").alias("score"),
    )


def _add_correction(value_column: str, correction_column: str) -> Column:
    return col(value_column) + zeroifnull(correction_column)


def _most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return counts for the top `limit` words of at most 64 bytes, most frequent first."""
    short_words = counts.where(octet_length("word") <= 64)
    top_words = top_k_by_count(short_words, "word", limit).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append the EOS token."""
    vocabulary, token_ids, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([EOS_TOKEN], vocabulary.type)]),
        np.insert(token_ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _encode_symbols(
    vocabulary: pa.Array, words: list[str], shape: NetworkShape
) -> np.ndarray:
    """Map each word to its own symbol, falling back to the symbol of its rare-word class."""
    prefixes = pc.utf8_slice_codeunits(
        vocabulary, 0, _CLASS_LETTERS
    ).dictionary_encode()
    hashes = np.array(
        [crc32(prefix.encode()) for prefix in prefixes.dictionary.to_pylist()]
    )
    class_ids = shape.words + hashes[prefixes.indices.to_numpy()] % shape.rare_classes
    word_ids = (
        pc.index_in(vocabulary, pa.array(words, vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(word_ids < 0, class_ids, word_ids).astype(_symbol_dtype(shape))


def _symbol_dtype(shape: NetworkShape) -> np.dtype:
    return np.min_scalar_type(-1 - shape.symbols)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        vocabulary, token_ids, _ = _tokenize(batch["text"])
        counts = np.bincount(token_ids)
        yield pa.record_batch({"word": vocabulary, "count": counts}).filter(counts > 0)


def _train(
    model: LanguageModel, texts: DataFrame, settings: TrainingSettings
) -> LanguageModel:
    """Train for one epoch, assigning each `text` to a stage and shard by its `draw` hash."""
    shape, words = model.shape, model.words

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            vocabulary, token_ids, offsets = _tokenize(batch["text"])
            symbols = _encode_symbols(vocabulary, words, shape)[token_ids]
            encoded = [
                sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])
            ]
            yield pa.record_batch({"draw": batch["draw"], "symbols": encoded})

    total_shards = model.tokens / settings.shard_tokens
    num_stages = max(settings.portions, ceil(total_shards).bit_length())
    # Stage n gets the 2**n hash buckets whose 1-based index has a bit length of n + 1.
    num_buckets = 2**num_stages - 1
    stage_expr = length(F.bin(pmod("draw", lit(num_buckets)) + 1)) - 1
    encoded = texts.mapInArrow(encode_batches, "draw long, symbols binary").withColumn(
        "portion", stage_expr
    )
    materialized = snapshot(encoded, partition_by="portion")
    for stage in range(num_stages):
        num_shards = max(ceil(total_shards * 2**stage / num_buckets), 1)
        shards = materialized.where(col("portion") == stage).repartition(
            num_shards, "draw"
        )
        learning_rate = settings.learning_rate / (1 + stage)
        weights = _train_and_average(
            shards.sortWithinPartitions("draw"), model, settings, learning_rate
        )
        model = model._replace(weights=weights)
    return model


def _train_and_average(
    shards: DataFrame,
    model: LanguageModel,
    settings: TrainingSettings,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition's `symbols` and return the token-weighted average of the weights."""
    shape, weights = model.shape, model.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shape, weights.copy())
        num_tokens = 0
        for batch in batches:
            symbols = np.frombuffer(
                b"".join(batch["symbols"].to_pylist()), _symbol_dtype(shape)
            )
            lanes = min(
                len(symbols) // (settings.steps * _UPDATES_PER_BATCH) + 1,
                settings.lanes,
            )
            network.train(symbols, lanes, settings.steps, learning_rate)
            num_tokens += len(symbols)
        if num_tokens:
            quantized = (network.weights / _WEIGHT_UNIT).round().astype(np.int64)
            indices = np.arange(len(quantized))
            token_counts = np.full(len(quantized), num_tokens)
            yield pa.record_batch(
                {"place": indices, "units": quantized, "tokens": token_counts}
            )

    weighted_sum = F.sum(
        col("units").cast("decimal(18)") * col("tokens").cast("decimal(18)")
    )
    means = (
        shards.mapInArrow(train_partition, "place long, units long, tokens long")
        .groupBy("place")
        .agg(
            (weighted_sum.cast("double") / F.sum("tokens") * _WEIGHT_UNIT)
            .cast("float")
            .alias("mean")
        )
        .toArrow()
    )
    return means.sort_by("place")["mean"].to_numpy() if len(means) else weights
