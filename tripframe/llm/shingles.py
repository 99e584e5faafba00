"""Convert texts to sets of hashed word shingles and compute their intersection sizes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tripframe.llm.batches import split_words

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `width` words.

    Only ASCII letters are lower-cased. A text with fewer than `width` words has a single shingle of
    all its words, and an empty text has none.
    """
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
    )[word_ids]
    shingle_hashes = _shingle_hashes(word_hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield _shingle_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sets = [*left, *right]
    tokens = np.concatenate(sets)
    order = tokens.argsort()
    tokens = tokens[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    column_ids = np.append(0, np.cumsum(tokens[1:] != tokens[:-1]))
    left_counts = np.bincount(column_ids, set_ids < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(column_ids))
    set_ids = set_ids[is_shared[column_ids]]
    column_ids = (is_shared.cumsum() - 1)[column_ids[is_shared[column_ids]]]

    sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = np.count_nonzero(is_shared)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*column_ids.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[batch], column_ids[batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
