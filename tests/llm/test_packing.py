import random
import re
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support.compare import explain_plan
from tripframe.llm import queries
from tripframe.llm.bin_evolution import Island, best_fit
from tripframe.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_sequences,
    assign_chunks_to_sequences,
)
from tripframe.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    chunk_documents,
    read_tokenizer_json,
)

# Synthetic texts covering Unicode whitespace, combining marks, special tokens and separators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's  ΟΔΟΣ İstanbul's",
    "a b c\x1cd\x85e\x0bf ́g é",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
    "¶ ¦ ¬ † ™ ^ ~ ` a™ ™b ™™ 😀 \x00",
    "z" * 5000,
]


def reference_encoder(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_and_count_sequences(rows, capacity):
    """Assert that chunks are contiguous and no sequence exceeds capacity; return the sequence count."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for chunks in by_sequence.values():
        end = 0
        for offset, length in sorted(chunks):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    encoder = Encoder(read_tokenizer_json(name), {})
    reference_encode = reference_encoder(name)
    assert encoder.by_word == (name == queries.TOKENIZER)
    assert len(encoder.separator_ids) == 1

    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in actual] == list(
            map(reference_encode, texts)
        )

    for texts in (EDGE_CASE_TEXTS, [None], [""], [" ".join(random_words(1, 700))]):
        assert_ids_match(texts)
    alphabet = st.one_of(st.sampled_from(" \n'sA.1¶́ "), st.characters(codec="utf-8"))
    given_texts = given(
        st.lists(st.text(alphabet, max_size=30), min_size=1, max_size=4)
    )
    settings(max_examples=150, deadline=None, database=None)(
        given_texts(assert_ids_match)
    )()


@pytest.mark.parametrize("in_one_step", [False, True])
def test_documents_round_trip_through_packed_sequences(spark, in_one_step):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, seed * 7 % 90)) for seed in range(120)),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    chunks = chunk_documents(
        docs, read_tokenizer_json(queries.TOKENIZER), max_tokens=128
    )
    config = EvolutionConfig(shard_pieces=64, children=10)
    if in_one_step:
        sequences = pack_sequences(chunks, 128, config)
        assert (
            len(
                re.findall(
                    r"Exchange\nInput.*\bids#", explain_plan(sequences, "formatted")
                )
            )
            == 1
        )
    else:
        sequences = assemble_sequences(assign_chunks_to_sequences(chunks, 128, config))

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        assert len(ids) == sequence.length <= 128
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    reference_encode = reference_encoder(queries.TOKENIZER)
    for doc_id, text in enumerate(texts):
        ids = [*reference_encode(text), 0]
        assert chunks_by_doc[doc_id] == {
            i // 128: ids[i : i + 128] for i in range(0, len(ids), 128)
        }


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, None, None),
        (2, "a " * 2047, None),
    ]
    manifest = queries.packing_manifest(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert Counter((row.doc_id, row.length) for row in manifest) == {
        (1, 3): 2,
        (None, 1): 1,
        (2, 2048): 1,
    }
    assert check_and_count_sequences(manifest, 2048) == 2


def test_invalid_length_chunks_get_separate_sequences_and_keep_columns(spark):
    chunks = spark.createDataFrame([(None,), (0,), (11,), (4,), (6,)], "length int")
    assignments = assign_chunks_to_sequences(
        with_clashing_columns(chunks), 10
    ).collect()
    assert len({row.sequence_id for row in assignments}) == 4
    assert {(row.key, row["a.b"]) for row in assignments} == {("extra", "extra")}


def test_empty_input_returns_no_chunks(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_best_fit_selects_tightest_bin():
    assert best_fit([3, 5, 8, 2], np.array([5, 3, 7]), 10) == [1, 0, 3, 3]


def test_evolution_beats_best_fit_decreasing_on_hard_input(spark):
    rng = random.Random(0)
    lengths = [rng.randint(300, 600) for _ in range(600)]
    baseline = (
        Island(np.array(lengths), 2048, [0]).first_packing(is_plain=True).max() + 1
    )
    assignments = assign_chunks_to_sequences(
        spark.createDataFrame(zip(lengths), "length long")
    ).collect()
    lower_bound = ceil(sum(lengths) / 2048)
    assert sorted(row.length for row in assignments) == sorted(lengths)
    assert (
        check_and_count_sequences(assignments, 2048) - lower_bound
        <= (baseline - lower_bound) / 2
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=40))
def test_evolved_packings_are_valid_and_best_cost_does_not_increase(lengths):
    island = Island(np.array(lengths), 20, [1])
    island.fewest_bins = 0
    initial = [island.first_packing(is_plain) for is_plain in (True, False, False)]
    evolved = island.evolve(initial, size=30, children=25)
    assert island.cost(evolved[0]) <= island.cost(initial[0])
    for packing in evolved:
        bin_loads = np.bincount(packing, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 20


def optimal_sequence_count(lengths, capacity, bin_loads=()):
    """Return the minimum sequence count by trying each chunk in every existing sequence and a new one."""
    if not lengths:
        return len(bin_loads)
    length, *rest = lengths
    next_states = {
        tuple(sorted((*bin_loads[:i], load + length, *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
        if load + length <= capacity
    }
    return min(optimal_sequence_count(rest, capacity, state) for state in next_states)


def test_evolution_usually_finds_optimum_on_small_inputs_where_best_fit_does_not(spark):
    rng, hard_cases, gaps = random.Random(0), [], []
    for seed in range(300):
        lengths = sorted((rng.randint(18, 55) for _ in range(9)), reverse=True)
        island, optimum = Island(
            np.array(lengths), 100, [seed]
        ), optimal_sequence_count(lengths, 100)
        initial = [island.first_packing(i == 0) for i in range(4)]
        if initial[0].max() + 1 > optimum:
            hard_cases.append((lengths, optimum))
            gaps.append(
                island.evolve(initial, size=4, children=360)[0].max() + 1 - optimum
            )
    assert (
        len(hard_cases) >= 10
        and set(gaps) <= {0, 1}
        and sum(gaps) <= 0.2 * len(hard_cases)
    )
    for lengths, optimum in hard_cases[:2]:
        assignments = assign_chunks_to_sequences(
            spark.createDataFrame(zip(lengths), "length long"), 100
        ).collect()
        assert check_and_count_sequences(assignments, 100) == optimum


def test_sample_data_is_packed_within_one_sequence_of_lower_bound(spark, samples):
    data_dir = str(samples / "sf0.001")
    manifest = queries.packed_pieces(spark, data_dir).collect()
    expected = set()
    reference_encode = reference_encoder(queries.TOKENIZER)
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = np.array([*reference_encode(row.text), 0], TOKEN_DTYPE)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.add(
                (row.doc_id, start // 2048, start, len(chunk), zlib.crc32(chunk))
            )
    assert sorted(row[:5] for row in manifest) == sorted(expected)
    assert (
        check_and_count_sequences(manifest, 2048)
        <= ceil(sum(row.length for row in manifest) / 2048) + 1
    )
