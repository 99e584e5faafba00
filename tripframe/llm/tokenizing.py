"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tripframe.llm.batches import (
    BATCH_BYTES,
    limit_batch_bytes,
    split_words,
    rebatch_by_bytes,
)
from tripframe.llm.words import WordCache, get_or_compute

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_WORD_BATCH_SIZE = 512
# Rare characters. The first that encodes as a single token delimits words for bulk encoding.
_SEPARATORS = "¶¦¬†™^~`"
_PROBE_TEXT = " One  two\tthree's,\n4 \r\n«five» ^ six "
_PLAIN_WORD_PATTERN = re.compile("[a-z]+")
_PLAIN_WORD_PROBES = "a", "the", "abcdefghijklmnopqrstuvwxyz" * 10


def read_tokenizer_bytes(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from `directory`, which defaults to TOKENIZER_DIR.

    The file only needs to exist on the driver.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def read_tokenizer_json(name: str, directory: str | None = None) -> str:
    """Read a `tokenizers` JSON file as text. See `read_tokenizer_bytes`."""
    return read_tokenizer_bytes(name, directory).decode()


def load_byte_level_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a byte-level BPE with padding and truncation disabled.

    Raises ValueError for any other tokenizer, since only this type is guaranteed to give the same
    tokens for a whole text as for its words from `words.split_words`.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not isinstance(tokenizer.model, BPE) or not isinstance(pre_tokenizer, ByteLevel):
        raise ValueError("the tokenizer is not a byte-level BPE")
    if (
        tokenizer.normalizer
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(
            "the tokenizer changes its text, or does not split it into words"
        )
    if any(
        token.lstrip or token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        raise ValueError("the tokenizer has an added token that reaches beyond a word")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_documents(
    documents: DataFrame,
    tokenizer_json: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: the document id, zero-based `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document's tokens, so a null or empty text yields one token.
    Documents longer than `max_tokens` are split into chunks of that length plus a remainder.
    Duplicate rows are each chunked, and null ids are preserved. Other columns are ignored.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast((tokenizer_json, {}))
    end_token = np.array(end_id, TOKEN_DTYPE).tobytes()
    chunk_bytes = max_tokens * TOKEN_DTYPE.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*broadcast.value)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES // 2):
            row_indices, chunk_indices, chunks = [], [], []
            for row_index, ids in enumerate(encoder.encode(batch["text"])):
                ids += end_token
                for chunk_index, start in enumerate(range(0, len(ids), chunk_bytes)):
                    row_indices.append(row_index)
                    chunk_indices.append(chunk_index)
                    chunks.append(ids[start : start + chunk_bytes])
            columns = (
                batch["id"].take(row_indices),
                pa.array(chunk_indices, pa.int32()),
                pa.array(chunks),
            )
            yield pa.record_batch(list(columns), ["id", "piece", "ids"])

    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, ids binary"
    return texts.mapInArrow(chunk_batches, schema).select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class Encoder:
    """Encodes texts to a tokenizer's exact ids, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, which saves most of the work. Results are stored in the
    size-limited `cache`, which encoders for the same tokenizer may share.
    """

    def __init__(self, tokenizer_json: str, cache: WordCache):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = cache
        self.by_word = self._ids(_PROBE_TEXT) == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )
        self.split_word = self.tokenizer.model.tokenize
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.keeps_plain_words = not any(map(str.isalpha, added_tokens)) and all(
            self._plain_ids(word) == self._ids(word) for word in _PLAIN_WORD_PROBES
        )
        candidates = {
            char: np.frombuffer(self._ids(char), TOKEN_DTYPE) for char in _SEPARATORS
        }
        self.separator, self.separator_ids = min(
            candidates.items(), key=lambda item: len(item[1]) != 1
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the packed token ids of each text."""
        if not self.by_word:
            return (self._ids(text.as_py() or "") for text in texts)
        vocabulary, codes, text_offsets = split_words(texts)
        ids = get_or_compute(self.memory, vocabulary, self._word_ids)["ids"]
        encoded_words = ids.cast(pa.large_binary()).take(codes)
        _, word_offsets, ids = encoded_words.buffers()
        byte_offsets = np.frombuffer(word_offsets, np.int64, len(encoded_words) + 1)[
            text_offsets
        ].tolist()
        return (ids[start:end].to_pybytes() for start, end in pairwise(byte_offsets))

    def _word_ids(self, words: pa.Array) -> pa.RecordBatch:
        id_arrays = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_numpy(zero_copy_only=False)
            id_arrays.append(pa.array(self._ids_of_each(batch), pa.binary()))
        return pa.record_batch({"ids": pa.concat_arrays(id_arrays)})

    def _ids_of_each(self, words: Sequence[str]) -> list[bytes]:
        """Encode each word. Plain a-z words skip normalization and pre-tokenization when safe."""
        is_plain = [
            self.keeps_plain_words and _PLAIN_WORD_PATTERN.fullmatch(word)
            for word in words
        ]
        bulk_ids = iter(
            self._ids_in_bulk(
                [word for word, plain in zip(words, is_plain) if not plain]
            )
        )
        return [
            self._plain_ids(word) if plain else next(bulk_ids)
            for word, plain in zip(words, is_plain)
        ]

    def _plain_ids(self, word: str) -> bytes:
        return b"".join(
            [token.id.to_bytes(4, "little") for token in self.split_word(word)]
        )

    def _ids_in_bulk(self, words: Sequence[str]) -> list[bytes]:
        """Encode words in one call if a single-token separator delimits them, else one by one."""
        if len(self.separator_ids) == 1:
            ids = self._ids(f" {self.separator} ".join(["", *words, ""]))
            offsets = (
                np.flatnonzero(np.frombuffer(ids, TOKEN_DTYPE) == self.separator_ids)
                * TOKEN_DTYPE.itemsize
            )
            if len(offsets) == len(words) + 1:
                return [
                    ids[start + TOKEN_DTYPE.itemsize : end]
                    for start, end in pairwise(offsets.tolist())
                ]
        return list(map(self._ids, words))

    def _ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()
