"""Check token alignment against a reference that encodes each full text. All texts are synthetic."""

import base64
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_texts,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support.compare import values
from tripframe.llm import alignment, queries
from tripframe.llm.alignment import align_tokenizers
from tripframe.llm.token_links import TokenAligner, TokenizerPair
from tripframe.llm.tokenizing import read_tokenizer_bytes, read_tokenizer_json


@pytest.fixture(scope="module")
def tokenizers():
    serialized = read_tokenizer_json(queries.BYTE_TOKENIZER), read_tokenizer_bytes(
        queries.PIECE_TOKENIZER
    )
    return TokenizerPair(*serialized)


def reference_alignment(tokenizers, rows):
    """Return the expected per-document rows and token pair counts.

    The token bytes for tokenizer A are loaded from a separate tiktoken file.
    """
    tokenizer_a = Tokenizer.from_str(tokenizers.a)
    tokenizer_b = SentencePieceProcessor(model_proto=tokenizers.b)
    tokenizer_a.encode_special_tokens = True
    ranks = map(bytes.split, read_tokenizer_bytes("byte_bpe_50k.tiktoken").splitlines())
    a_bytes = {
        int(token_id): base64.b64decode(token_b64) for token_b64, token_id in ranks
    }

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(text):
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = tokenizer_b.encode(text)
        token_bytes = [a_bytes[a_id] for a_id in a_ids], [
            get_b_bytes(b_id) for b_id in b_ids
        ]
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            return 0, 0, [], []
        a_ends, b_ends = (list(accumulate(map(len, side))) for side in token_bytes)
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared_boundaries]
        for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
            for token_id, end in zip(ids, ends):
                groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
        links = [
            (a_id, b_id)
            for a_id, start, end in zip(a_ids, [0, *a_ends], a_ends)
            for b_id in b_ids[
                bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1
            ]
        ]
        return (
            len(a_ids),
            len(b_ids),
            ["|".join(map(",".join, group)) for group in groups],
            links,
        )

    aligned = [(doc_id, *align(text or "")) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    pairs = {
        (a_id, b_id): (count, count == max_counts[b_id])
        for (a_id, b_id), count in counts.items()
    }
    return [
        (doc_id, n_a, n_b, len(groups), len(links))
        + (
            sum(pairs[link][1] for link in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for doc_id, n_a, n_b, groups, links in aligned
    ], pairs


def test_edge_case_and_duplicate_texts_match_reference(
    spark, tokenizers, any_limits, request
):
    texts = [
        None,
        "",
        " ",
        "a ",
        "  a",
        "a ▁b",
        "▁",
        *["a hot text"] * 40,
        *edge_case_texts(3000),
    ]
    texts += [" " * 999, "x" * 30_000, " ".join(random_words(0, 30_000))]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, None)]
    docs = with_clashing_columns(
        spark.createDataFrame([(*row, None) for row in rows], DOCUMENT_SCHEMA)
    )
    broadcast_threshold = 50 if "tight" in request.node.name else 2**20
    result = align_tokenizers(docs, tokenizers, broadcast_pairs=broadcast_threshold)
    expected, expected_pairs = reference_alignment(tokenizers, rows)
    assert expected[5] == (5, 0, 0, 0, 0, 0, 0, "")
    assert Counter(values(result.documents)) == Counter(expected)
    assert {row[:2]: row[2:] for row in values(result.pairs)} == expected_pairs


def test_aligning_slices_matches_aligning_full_batch(tokenizers):
    texts = pa.array([*edge_case_texts(300), None, "", "a▁", "a"])
    aligner = TokenAligner(tokenizers, {})
    expected = TokenAligner(tokenizers, {}).align(texts)
    batches = [
        aligner.align(texts[start : start + 7]) for start in range(0, len(texts), 7)
    ]
    assert pa.concat_batches(batches).equals(expected) and aligner.align(texts).equals(
        expected
    )


def test_each_distinct_text_is_aligned_once(spark, tokenizers, monkeypatch):
    original_align, input_dfs = alignment._aligned, []
    monkeypatch.setattr(
        alignment,
        "_aligned",
        lambda *args: input_dfs.append(args[0]) or original_align(*args),
    )
    result = align_tokenizers(documents(spark, ["the"] * 30 + ["a"]), tokenizers)
    assert sorted(values(input_dfs[0], "text", "copies")) == [("a", 1), ("the", 30)]
    assert sorted(values(result.pairs, "count")) == [1, 30]


def test_handles_empty_input_and_invalid_utf8(spark, tokenizers):
    assert align_tokenizers(documents(spark, []), tokenizers).documents.collect() == []
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff') AS text")
    assert values(align_tokenizers(invalid_df, tokenizers).documents) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_token_alignment_query_matches_reference_on_sample_data(
    spark, samples, tokenizers
):
    sf_dir = str(samples / "sf0.01")
    rows = values(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (*metrics, groups and sha256(groups.encode()).hexdigest())
        for *metrics, groups in reference_alignment(tokenizers, rows)[0]
    ]
    assert sorted(values(queries.token_alignment(spark, sf_dir))) == sorted(expected)
