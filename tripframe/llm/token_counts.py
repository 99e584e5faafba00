"""Compute exact token counts while running as few BPE merges as possible.

Most pre-tokens in natural text are vocabulary entries. That does not guarantee they encode as one
token, since the merge order may split them differently. Every entry is therefore checked once
before the job, and only those verified to encode as a single token skip the merge step.

The job is a single pass with no shuffle. It broadcasts the tokenizer and the verified entries.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tripframe.llm.batches import (
    BATCH_BYTES,
    slices_by_bytes,
    limit_batch_bytes,
    segment_sums,
)
from tripframe.llm.rows import unwrap_rows, wrap_rows
from tripframe.llm.tokenizing import load_byte_level_tokenizer
from tripframe.llm.words import WordCache, get_or_compute, split_words

_COUNT_COLUMNS = ("n_tokens", "n_whole")


def find_whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Return the vocabulary entries, in byte-level form, that BPE encodes as a single token."""
    tokenizer = load_byte_level_tokenizer(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


def count_tokens(
    documents: DataFrame, tokenizer_json: str, *, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the byte-level BPE token count, and `n_whole`, the tokens needing no merges.

    No special tokens, padding or truncation are applied, regardless of text length. An added token
    that appears in a text counts as one token. Null or empty texts have zero tokens, and invalid
    UTF-8 bytes count as U+FFFD. Duplicate rows are preserved. The new columns overwrite existing
    columns of the same name.
    """
    spark = documents.sparkSession
    broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, find_whole_tokens(tokenizer_json), {})
    )

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*broadcast.value)
        for texts in batches:
            slices = slices_by_bytes(texts, BATCH_BYTES)
            yield pa.concat_arrays(
                [counter.count(texts[row_slice]) for row_slice in slices]
            )

    limit_batch_bytes(spark)
    counts_df = wrap_rows(
        documents, counts=count_udf(make_valid_utf8(col(text_column)))
    )
    return unwrap_rows(counts_df.select("row", "counts.*"), *_COUNT_COLUMNS)


class TokenCounter:
    """Counts tokens once per distinct word, skipping BPE merges for `whole_tokens`."""

    def __init__(
        self, tokenizer_json: str, whole_tokens: frozenset[str], cache: WordCache
    ):
        tokenizer = load_byte_level_tokenizer(tokenizer_json)
        self._whole, self._memory = whole_tokens, cache
        self._pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._between_added = re.compile("|".join(longest_first) or "(?!)").split

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_tokens` and `n_whole` for each text."""
        vocabulary, codes, offsets = split_words(texts)
        word_counts = get_or_compute(self._memory, vocabulary, self._count_words)
        sums = [
            segment_sums(word_counts[name].to_numpy()[codes], offsets, np.int64)
            for name in _COUNT_COLUMNS
        ]
        return pa.StructArray.from_arrays(sums, _COUNT_COLUMNS)

    def _count_words(self, words: pa.Array) -> pa.RecordBatch:
        counts = map(self._count_word, words.to_numpy(zero_copy_only=False))
        return pa.record_batch(
            [*np.fromiter(counts, (np.int32, 2), len(words)).T], _COUNT_COLUMNS
        )

    def _count_word(self, word: str) -> tuple[int, int]:
        segments = self._between_added(word)
        n_whole, n_merged = len(segments) - 1, 0
        for segment in segments:
            for pre_token, _ in self._pre_tokens(segment):
                if pre_token in self._whole:
                    n_whole += 1
                else:
                    n_merged += len(self._merge(pre_token))
        return n_whole + n_merged, n_whole
