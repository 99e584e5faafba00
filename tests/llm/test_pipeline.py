"""Test the five pipeline stages on a synthetic corpus. The email address and secret key are fake."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import random_words, with_clashing_columns
from tripframe.llm import queries
from tripframe.llm.tokenizing import TOKEN_DTYPE, read_tokenizer_json

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def write_corpus(spark, data_dir, rows, labels):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs.dtypes


def actual_pieces(sequences):
    actual = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        assert (
            len(ids) == row.length == sum(chunk.length for chunk in row.pieces) <= 2048
        )
        for doc_id, (offset, length, _, chunk_index) in zip(row.doc_ids, row.pieces):
            actual[doc_id, chunk_index, tuple(ids[offset : offset + length])] += 1
    return actual


def expected_pieces(rows):
    encode = Tokenizer.from_str(read_tokenizer_json(queries.TOKENIZER)).encode
    expected = Counter()
    for row in rows:
        ids = (*encode(row.text or "", add_special_tokens=False).ids, 0)
        for start in range(0, len(ids), 2048):
            expected[row.doc_id, start // 2048, ids[start : start + 2048]] += 1
    return expected


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    high_quality = {i: " ".join(random_words(i, 40 + i)) for i in range(60)}
    low_quality = {100 + i: " ".join(["$$$"] * (40 + i)) for i in range(20)}
    edge_cases = {
        200: high_quality[7],
        201: f"{high_quality[8]} more",
        202: " ".join(random_words(202, 90)) + " ann@mail.example",
        203: " ".join(random_words(203, 3000)),
        204: None,
        205: "",
        None: " ".join(random_words(206, 50)),
    }
    texts = high_quality | low_quality | edge_cases
    rows = [
        (doc_id, text, None, "small" if doc_id == 3 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in low_quality)) for doc_id in texts]
    input_dtypes = write_corpus(spark, tmp_path, [*rows, rows[0]], labels)

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.dtypes for df in stage_outputs] == [input_dtypes] * 4
    accepted, deduplicated, masked, mixed = (df.collect() for df in stage_outputs)

    def count_ids(records):
        return Counter(row.doc_id for row in records)

    assert count_ids(accepted) == Counter([*high_quality, *edge_cases, 0])
    assert (
        count_ids(deduplicated)
        == Counter({*high_quality, *edge_cases} - {200, 201})
        == count_ids(masked)
    )
    (changed,) = set(masked) - set(deduplicated)
    # All of this document's words are unique to it, but each shares a prefix with a word in another document.
    assert (
        changed.text
        == " ".join(f"{word[:2]}*" for word in random_words(202, 90)) + " [EMAIL]"
    )
    assert changed.n_chars == len(changed.text)
    assert set(mixed) <= set(masked) and count_ids(mixed)[3] == 3
    assert count_ids(
        chunk for row in packed for chunk in row.pieces if chunk.piece == 0
    ) == count_ids(mixed)
    assert actual_pieces(packed) == expected_pieces(mixed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    rows = [
        (None, None, None, None, None),
        (1, "", "en", None, 0),
        *[(2, "a repeated row", None, None, 14)] * 2,
        (3, " ".join(random_words(3, 60_000)), None, None, None),
        (4, 'a row token = "made-up-key"', "en", None, 27),
    ]
    write_corpus(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result = stage(spark, docs, str(tmp_path))
    if name == "packing":
        assert actual_pieces(result.collect()) == expected_pieces(docs.collect())
        return
    expected = {
        "near_duplicates": set(rows),
        "personal_data": [*rows[:-1], (4, "a row [SECRET]", "en", None, 14)],
    }
    assert result.dtypes == docs.dtypes
    extra_values = ("extra",) * (len(docs.columns) - 5)
    assert Counter(map(tuple, result.collect())) == Counter(
        row + extra_values for row in expected.get(name, rows)
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_corpus(spark, tmp_path, [(i, "text", None, None, 4) for i in range(4)], [])
    started_stages = []

    def make_stage(name):
        def run(_, docs, __):
            started_stages.append(name)
            # The second stage fails on its first attempt, partway through its write.
            limit = 3 if started_stages == ["first", "second"] else 4
            return docs.where(
                f"assert_true(doc_id < {limit}, 'stopped by the test') IS NULL"
            )

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 4
    assert started_stages == ["first", "second", "second"]
