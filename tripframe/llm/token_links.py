"""Align two tokenizations of the same bytes.

Tokenizer A is a byte-level BPE. Tokenizer B is a SentencePiece BPE, which prepends a space to its
input, so A's input gets the same prefix. Token boundaries shared by both tokenizers split a text
into *groups*. A *link* is a pair of tokens whose byte ranges overlap, so there is one link between
any two consecutive token boundaries, whichever tokenizer they come from.
"""

import re
from collections.abc import Iterator
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tripframe.llm.batches import segment_sums, text_bytes
from tripframe.llm.tokenizing import load_byte_level_tokenizer
from tripframe.llm.words import (
    WordCache,
    ends_in_whitespace,
    get_or_compute,
    split_words,
    strings_from_offsets,
)

# A pair of ids is packed into one integer, with B's id in this many low bits.
ID_BITS = 20

# Bytes that a byte-level vocabulary maps to themselves. The rest are remapped starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "▁"
# An arbitrary word that absorbs B's implicit leading space, so later words supply their own.
_DUMMY_PREFIX = "a"
_WORD_BATCH_SIZE = 64
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


class TokenizerPair(NamedTuple):
    """Tokenizer A as `tokenizers` JSON and tokenizer B as a serialized SentencePiece model."""

    a: str
    b: bytes


class TokenAligner:
    """Aligns texts word by word, since neither tokenizer has tokens that cross word boundaries."""

    def __init__(self, tokenizers: TokenizerPair, cache: WordCache):
        self._memory = cache
        self._a = load_byte_level_tokenizer(tokenizers.a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=tokenizers.b)
        self._opening_tokens = len(self._b.encode(_DUMMY_PREFIX))
        self._spellings = [*self._spellings_of_a()], [*self._spellings_of_b()]
        if any(re.search(rb"\S ", token_bytes) for token_bytes in self._spellings[1]):
            raise ValueError(
                "the SentencePiece model has pieces that span several words"
            )
        if max(map(len, self._spellings)) > 2**ID_BITS:
            raise ValueError(f"a vocabulary has more than {2**ID_BITS} tokens")
        self._lengths = [np.array(list(map(len, vocab))) for vocab in self._spellings]

    def _spellings_of_a(self) -> Iterator[bytes]:
        byte_decoder = dict(
            zip(count(0x100), sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
        )
        added_tokens = self._a.get_added_tokens_decoder()
        for token_id in range(self._a.get_vocab_size()):
            token = self._a.id_to_token(token_id)
            yield (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

    def _spellings_of_b(self) -> Iterator[bytes]:
        token_ids = list(range(self._b.get_piece_size()))
        for piece, is_byte in zip(
            self._b.id_to_piece(token_ids), self._b.is_byte(token_ids)
        ):
            piece_text = piece.replace(_SENTENCEPIECE_SPACE, " ")
            yield bytes.fromhex(piece[3:5]) if is_byte else piece_text.encode()

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return `n_a`, `n_b`, `n_groups`, `n_links`, `groups` and `links` for each text.

        `groups` is serialized as "a1,a2|b1;a3|b2,b3". `links` holds each distinct linked `pair` of
        ids with its occurrence count in `times`. A text has no tokens if it is null, empty or does
        not round-trip through both tokenizers.
        """
        filled_texts = texts.fill_null("")
        vocabulary, codes, offsets = split_words(
            pc.binary_replace_slice(filled_texts, 0, 0, " ")
        )
        alignments = get_or_compute(self._memory, vocabulary, self._align_words)

        is_valid = (
            segment_sums((alignments["n_a"].to_numpy() == 0)[codes], offsets, np.int64)
            == 0
        )
        is_valid &= pc.binary_length(filled_texts).to_numpy() > 0
        codes = codes[is_valid.repeat(np.diff(offsets))]
        offsets = _sizes_to_offsets(np.diff(offsets) * is_valid)
        counts = {
            name: segment_sums(alignments[name].to_numpy()[codes], offsets, np.int64)
            for name in _COUNT_COLUMNS
        }
        serialized, byte_offsets = text_bytes(alignments["groups"].take(codes))
        groups = pc.ascii_rtrim(
            strings_from_offsets(serialized, byte_offsets[offsets]), ";"
        )
        links = _count_pairs_per_text(
            alignments["pairs"].take(codes).flatten().to_numpy(), counts["n_links"]
        )
        return pa.record_batch(counts | {"groups": groups, "links": links})

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's counts, `groups` (each terminated by ";") and linked id `pairs`."""
        (a_ids, b_ids), is_valid = self._encode(words)
        word_offsets = _sizes_to_offsets(pc.binary_length(words).to_numpy() * is_valid)
        a_ends = self._lengths[0][a_ids].cumsum()
        b_ends = self._lengths[1][b_ids].cumsum()
        end_counts = np.bincount(np.append(a_ends, b_ends))
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        pairs = (
            a_ids[a_ends.searchsorted(link_ends)] << ID_BITS
            | b_ids[b_ends.searchsorted(link_ends)]
        )

        sort_order = group_ends.searchsorted(np.append(a_ends, b_ends)).argsort(
            kind="stable"
        )
        delimiter_codes = np.append(
            end_counts[a_ends] == 2, 2 * (end_counts[b_ends] == 2)
        )[sort_order]
        id_strings = pa.array(np.append(a_ids, b_ids)[sort_order]).cast(pa.string())
        entries = pc.binary_join_element_wise(
            id_strings, pa.array([",", "|", ";"]).take(delimiter_codes), ""
        )
        serialized, entry_offsets = text_bytes(entries)

        all_ends = a_ends, b_ends, group_ends, link_ends
        offsets = dict(
            zip(
                _COUNT_COLUMNS,
                (ends.searchsorted(word_offsets, side="right") for ends in all_ends),
            )
        )
        return pa.record_batch(
            {name: np.diff(bounds).astype(np.int32) for name, bounds in offsets.items()}
            | {
                "groups": strings_from_offsets(
                    serialized, entry_offsets[offsets["n_a"] + offsets["n_b"]]
                ),
                "pairs": pa.ListArray.from_arrays(
                    offsets["n_links"].astype(np.int32), pairs
                ),
            }
        )

    def _encode(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each tokenizer's flattened ids and a mask of the words that round-trip in both.

        Words that do not round-trip contribute no ids. Words are encoded in batches. A word with
        trailing whitespace ends its batch, since it would otherwise merge with the next word.
        """
        data, offsets = text_bytes(words)
        breaks = np.flatnonzero(ends_in_whitespace(data, offsets[1:])) + 1
        batch_bounds = np.union1d(
            breaks, [*range(0, len(words), _WORD_BATCH_SIZE), len(words)]
        )
        encodings = []
        is_valid = np.ones(len(words), bool)
        for start, end in pairwise(batch_bounds.tolist()):
            if ids := self._ids(data[offsets[start] : offsets[end]].tobytes()):
                encodings.append(ids)
                continue
            for word_index in range(start, end):
                ids = self._ids(
                    data[offsets[word_index] : offsets[word_index + 1]].tobytes()
                )
                is_valid[word_index] = ids is not None
                encodings.append(ids or ([], []))
        flat_ids = [
            chain.from_iterable([ids[side] for ids in encodings]) for side in (0, 1)
        ]
        return [np.fromiter(side_ids, np.int64) for side_ids in flat_ids], is_valid

    def _ids(self, segment: bytes) -> tuple[list[int], list[int]] | None:
        """Return both tokenizers' ids, or None if either does not decode back to `segment`."""
        text = segment.decode()
        (a_encoding,) = self._a.encode_batch_fast([text], add_special_tokens=False)
        id_lists = (
            a_encoding.ids,
            self._b.encode(_DUMMY_PREFIX + text)[self._opening_tokens :],
        )
        decoded = (
            b"".join([vocab[token_id] for token_id in ids])
            for vocab, ids in zip(self._spellings, id_lists)
        )
        return (
            id_lists
            if all(decoded_bytes == segment for decoded_bytes in decoded)
            else None
        )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum())


def _count_pairs_per_text(pairs: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return each text's distinct pairs and their counts (`times`), given the flattened pairs."""
    text_prefixes = np.arange(len(sizes) + 1) << 2 * ID_BITS
    keys, counts = np.unique(
        text_prefixes[:-1].repeat(sizes) | pairs, return_counts=True
    )
    columns = [keys & (2 ** (2 * ID_BITS) - 1), counts.astype(np.int32)]
    links = pa.StructArray.from_arrays(columns, ["pair", "times"])
    return pa.ListArray.from_arrays(
        keys.searchsorted(text_prefixes).astype(np.int32), links
    )
