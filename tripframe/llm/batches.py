"""Helpers for processing Arrow batches with NumPy: size-bounded text chunks, words and vectors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 8 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text i are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit if the session has none. `build_session` sets the same limit.

    The default of 10,000 rows suits numeric data, but for text it amounts to tens of megabytes,
    which both the JVM and the Python worker must hold in memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slices_by_bytes(
    texts: pa.Array, chunk_bytes: int = BATCH_BYTES // 4
) -> Iterator[slice]:
    """Yield evenly sized slices of about `chunk_bytes`. A single text is never split, however long."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    total_bytes = max(int(sizes.sum()), 1)
    chunk_ids = (
        (sizes.cumsum() - sizes) * round(total_bytes / chunk_bytes) // total_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
        # Arrow's pool would otherwise retain freed memory, even while the worker idles in other stages.
        pa.default_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = BATCH_BYTES // 4
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each holds about `chunk_bytes` in its `text` column."""
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], chunk_bytes):
            yield batch[chunk]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls count as empty."""
    _, offsets, data = (filled := texts.fill_null("").cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split the texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        bounds - blanks.searchsorted(bounds),
    )


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment `values[bounds[i]:bounds[i + 1]]`. The bounds must span all values."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
