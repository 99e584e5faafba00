"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    uses_python_worker,
    with_clashing_columns,
)
from tripframe.llm import queries
from tripframe.llm.sanitising import SanitisationPolicy, sanitise
from tripframe.llm.spans import (
    IDENTIFIER_KINDS,
    SECRET_KIND,
    EntityKind,
    find_entity_spans,
    has_entity,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted = [
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    ]
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_term_spans(texts):
    """Return the spans of revealing terms for each document ID.

    A term is revealing if it discloses at least 90% of the information content of one of the
    document's identifiers. Terms inside an identifier are excluded.
    """
    words = {
        doc_id: list(re.finditer(r"[^\W_]+", text or ""))
        for doc_id, text in texts.items()
    }
    terms = {
        doc_id: {word[0].lower() for word in matches}
        for doc_id, matches in words.items()
    }
    doc_freq = Counter(term for doc_terms in terms.values() for term in doc_terms)
    spans = {doc_id: reference_spans(text) for doc_id, text in texts.items()}
    docs_by_entity = defaultdict(set)
    docs_by_revealing_term = defaultdict(set)
    for doc_id, matches in spans.items():
        for kind, start, end in matches:
            value = texts[doc_id][start:end].lower()
            docs_by_entity[
                kind, tuple(digits(value)) if kind in ("card", "phone") else value
            ].add(doc_id)
    for doc_ids in docs_by_entity.values():
        prior = len(doc_ids) / len(texts)
        for term, joint_count in Counter(
            term for doc_id in doc_ids for term in terms[doc_id]
        ).items():
            if math.log(joint_count / doc_freq[term] / prior) >= 0.9 * -math.log(prior):
                docs_by_revealing_term[term] |= doc_ids
    return {
        doc_id: [
            f"term:{word.start()}:{word.end()}"
            for word in matches
            if doc_id in docs_by_revealing_term.get(word[0].lower(), ())
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in spans[doc_id]
            )
        ]
        for doc_id, matches in words.items()
    }


def sanitised(spark, texts, policy=SanitisationPolicy()):
    result = sanitise(documents(spark, texts), policy)
    assert not uses_python_worker(result)
    return [row.sanitised for row in result.orderBy("doc_id").collect()]


def test_identifier_spans_match_reference_patterns(spark):
    parts = [
        *"@@..+-_ ()aé😀\n",
        "0",
        "7",
        "255",
        "256",
        "1.2.3",
        "x@y.z",
        "+1 (555) 010",
    ]
    parts += ["4111 1111 1111 1111", "00000000", "9" * 30]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "4111111111111111@a.b",
        "+00000000000000",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)]
    text_col = col("text")
    result = documents(spark, texts).select(
        find_entity_spans(text_col, IDENTIFIER_KINDS),
        has_entity(text_col, IDENTIFIER_KINDS),
    )
    rows = result.collect()
    assert {span.kind for spans, _ in rows for span in spans} == set(REFERENCE_RULES)
    for text, (spans, has_any) in zip(texts, rows):
        assert [(span.kind, span.start, span.end) for span in spans] == reference_spans(
            text
        ), text
        assert has_any == bool(spans)


def test_revealing_terms_are_generalised_or_removed(spark, any_limits):
    # "quayside" and "Zzyzx" occur only with Ann's address, but other words begin with "qu" too.
    public = [f"the quiet harbour {word}" for word in random_words(0, 300)]
    private = [
        "Ann@mail.example is at the Quayside harbour in Zzyzx.",
        "😀 ann@mail.example: quayside, Zzyzx, lantern",
        *["bob@mail.example owns a xylophone"] * 3,
    ]
    assert sanitised(spark, private + public) == [
        "[EMAIL] is* at* the qu* harbour in* [REMOVED].",
        "😀 [EMAIL]: qu*, [REMOVED], [REMOVED]",
        *["[EMAIL] [REMOVED] [REMOVED] [REMOVED]"] * 3,
        *public,
    ]


def test_masks_unique_name_co_occurring_with_unique_email(spark):
    public = [*["write to the quiet harbour at noon"] * 20, "write to Xanthippe"]
    texts = ["write to Quillon Zzyzx at qz@mail.example", *public]
    assert sanitised(spark, texts) == ["write to qu* [REMOVED] at [EMAIL]", *public]


def test_threshold_is_a_fraction_of_entity_information_content(spark):
    # The entity is in 2 of 128 texts (6 bits). "ward" is in 8, leaving 2 bits, so it discloses 2/3.
    # "a" and "b" occur nowhere else, so they disclose all 6 bits.
    texts = ["Morbus ward a", "Morbus ward b", *["ward"] * 6, *["other"] * 120]
    kinds = [EntityKind("illness", "Morbus")]
    strict, lenient = (
        SanitisationPolicy(kinds, threshold, generalise=lambda _: lit("*"))
        for threshold in (0.66, 0.67)
    )
    assert sanitised(spark, texts, strict)[:3] == [
        "[ILLNESS] * *",
        "[ILLNESS] * *",
        "ward",
    ]
    assert sanitised(spark, texts, lenient)[:2] == [
        "[ILLNESS] ward *",
        "[ILLNESS] ward *",
    ]


def test_handles_nulls_overlapping_spans_and_very_long_texts(spark):
    cases = {
        None: None,
        "": "",
        "to 4111111111111111@a.example.": "[REMOVED] [EMAIL].",
        "a 10.0.0.5555 5555 5555 4444 b": "a 10.0.0.[CARD] b",
        "a 10.0.0.4 012 8888 8888 1881 b": "a [IP][CARD] b",
        "é a@b.c" * 20_000: "[REMOVED] [EMAIL]" * 20_000,
        "1" * 200_000
        + " "
        + "a" * 200_000
        + "@ x@y"
        + ".z" * 50_000: ("[REMOVED] [REMOVED]@ [EMAIL]"),
    }
    rows = [(None, text, None) for text in cases] + [(None, "", None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    actual = sanitise(docs).collect()
    assert len(actual) == len(rows) and {row.digest for row in actual} == {"extra"}
    assert [row.text[:50] for row in actual if row.sanitised != cases[row.text]] == []


def test_many_rare_words_do_not_cause_quadratic_runtime(spark):
    words = [f"w{i}x" for i in range(400_000)]
    texts = [" ".join(["ann@mail.example", *words, "end"]), *["the end"] * 20]
    start_time = time.perf_counter()
    masked = sanitised(spark, texts)[0]
    assert masked.split(" ") == ["[EMAIL]", *["[REMOVED]"] * len(words), "end"]
    # A linear scan of all terms for each word would take hours.
    assert time.perf_counter() - start_time < 300


def test_detects_secrets_without_matching_ordinary_prose(spark):
    secrets = [
        'token = "made-up-value"',
        "API_KEY: madeup123",
        "password='made-up'",
        "AKIA" + "MADEUP00" * 2,
        "Bearer " + "made-up." * 4,
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    ]
    texts = [f"use {secret} here" for secret in secrets]
    texts += [
        "The secret: patience.",
        "a token = 5",
        "Bearer of news",
        "Change your password.",
    ]
    result = documents(spark, texts).select(
        find_entity_spans(col("text"), [SECRET_KIND])["value"]
    )
    assert [matches for (matches,) in result.collect()] == [
        [secret] for secret in secrets
    ] + [[]] * 4


def test_empty_input_returns_no_rows(spark):
    assert sanitised(spark, []) == []


def test_sample_report_lists_all_identifiers_and_no_spans_for_clean_documents(
    spark, samples
):
    sample_dir = str(samples / "sf0.01")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    report = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    term_spans = reference_term_spans(texts)
    assert any(term_spans.values())
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialised = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialised).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry and "term" not in entry
        ] == serialised
        assert [
            entry for entry in row.spans.split(",") if "term" in entry
        ] == term_spans[row.doc_id]
        assert bool(row.spans) == bool(spans)
