"""Split texts at word boundaries that tokenizers never cross, and cache per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripframe.llm.batches import TokenizedTexts, text_bytes

# Starts empty. Workers reuse broadcast values across tasks, so a cache stored in one persists too.
WordCache = dict[str, pa.RecordBatch]

_MAX_CACHE_BYTES = 24 * 2**20
# Unicode has no whitespace above U+3000. U+180E was whitespace in older Unicode versions.
_WHITESPACE_CHARS = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]


def ends_in_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return whether the UTF-8 character before each end offset may be whitespace."""
    suffix_lookup = np.zeros((256, 256), bool)
    for char in _WHITESPACE_CHARS:
        suffix_lookup[..., *char.encode()[-2:]] = True
    return suffix_lookup[
        data.take(end_offsets - 2, mode="clip"), data.take(end_offsets - 1, mode="clip")
    ]


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the UTF-8 bytes between consecutive offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split before each space that follows a non-whitespace character, preserving every byte.

    A byte-level pre-tokenizer always splits at these positions, with no lookbehind or lookahead
    across them. A text's tokens are therefore the concatenated tokens of its words. A null text has
    no words.
    """
    data, text_offsets = text_bytes(texts)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~ends_in_whitespace(data, space_offsets)]] = is_boundary[
        text_offsets
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = strings_from_offsets(data, word_offsets).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets.searchsorted(text_offsets),
    )


def get_or_compute(
    cache: WordCache, words: pa.Array, compute: Callable[[pa.Array], pa.RecordBatch]
) -> pa.RecordBatch:
    """Return one row for each of the distinct `words`, calling `compute` on cache misses."""
    words, row_indices, cached_batches = (
        words.cast(pa.string()),
        np.full(len(words), -1),
        list(cache.values()),
    )
    for batch in cached_batches:
        # This argument order builds the hash table on the few input words, not the larger cache.
        matches = pc.index_in(batch["word"], words)
        row_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
    misses = words.filter(row_indices < 0)
    row_indices[row_indices < 0] = sum(map(len, cached_batches)) + np.arange(
        len(misses)
    )
    combined = pa.concat_batches(
        [*cached_batches, compute(misses).append_column("word", misses)]
    )
    # No eviction is needed: frequent words appear early, so a full cache already holds them.
    if combined.nbytes <= _MAX_CACHE_BYTES:
        cache["words"] = combined
    return combined.drop_columns("word").take(row_indices)
