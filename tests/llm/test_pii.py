"""Test PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphtables.llm import queries
from graphtables.llm.pii.boosting import fit_trees
from graphtables.llm.pii.candidates import ConcatenatedTexts
from graphtables.llm.pii.detection import detect_spans, find_pii, fit_span_model, redact
from graphtables.llm.pii.rules import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    luhn_checksum,
    find_strict_spans,
)
from graphtables.llm.pii.seeding import (
    generate_annotated_example,
    generate_synthetic_annotations,
)
from graphtables.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words, read_stored_rows
from tests.support import assert_same_rows, collect_by_id

# Unoptimised reference regexes for the strict rules.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def reference_pii_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            valid_by_kind = [
                True,
                all(int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])),
                14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                10 <= len(digits) <= 15,
            ]
            if valid_by_kind[kind]:
                yield match.start(), kind, match.end()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_span_model(
        generate_synthetic_annotations(read_table(spark, data_dir, "documents"))
    )


TEXT_FRAGMENTS = [
    *"@.. -+(aé😀٣0",
    "255",
    "256",
    "1.2",
    "a@b.c",
    "4111111111111111",
    "+1 555",
    "0000000",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(database=None, deadline=None, max_examples=1500)
def test_linear_time_rules_match_reference_regexes(text):
    assert find_strict_spans(text) == sorted(reference_pii_spans(text))


def test_corpus_strict_spans_are_preserved_and_clean_texts_have_no_spans(
    spark, corpus_dir
):
    rows_by_id = {
        row["doc_id"]: row
        for row in queries.personal_data_spans(spark, corpus_dir).collect()
    }
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), sorted(reference_pii_spans(text))
        labels = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert list(row[1:5]) == [
            sum(span[1] == kind for span in spans) for kind in range(4)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        assert spans or not row["spans"] or re.search(r"\b[0-9]{16}\b", text)
    assert not rows_by_id


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(4000, 3))
    labels = features[:, 0] * features[:, 1] > 0
    trees = fit_trees(features[:3000], labels[:3000], trees=20, depth=4)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_precision_and_recall_on_unseen_annotated_texts(model):
    rng = random.Random(2)
    words = random_words(2, 300)
    texts, annotations = zip(
        *(generate_annotated_example(words, rng) for _ in range(1500)), strict=True
    )
    true_spans = {
        (row, *span) for row, spans in enumerate(annotations) for span in spans
    }
    predicted = {
        (row, KINDS[kind], start, end): is_strict
        for row, detections in enumerate(detect_spans(pa.array(texts), model))
        for (start, kind, end), is_strict, _ in detections
    }
    model_spans = {span for span, is_strict in predicted.items() if not is_strict}
    assert len(true_spans & predicted.keys()) >= 0.95 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans) and len(
        model_spans
    ) > 0.3 * len(true_spans)


def test_redaction_depends_on_format_and_context(spark, model):
    expected = {
        "😀 ann@example.org, 192.0.2.7": "😀 <EMAIL>, <IP>",
        "write to ann [at] example [dot] org today": "write to <EMAIL> today",
        "ring (212) 555-0142 soon": "ring <PHONE> soon",
        "my phone: 2125550142 thanks": "my phone: <PHONE> thanks",
        "use 4111111111111111 5555555555554444 now": "use <CARD> <CARD> now",
        "from 2001:db8::8a2e today": "from <IP> today",
        "192.0.2.7@example.org": "<EMAIL>",
    }
    non_pii_texts = [
        "my order: 2125550142 thanks",
        "on 2024-03-15 or 15.03.2024",
        "version 2.0.",
    ]
    expected |= {text: text for text in non_pii_texts}
    docs = documents(spark, enumerate(expected))
    redacted = redact(docs, model)
    assert redacted.dtypes == docs.dtypes
    assert collect_by_id(redacted, "text", key="doc_id") == dict(
        enumerate(expected.values())
    )


def test_redaction_leaves_edge_case_rows_unchanged(spark, model):
    assert_same_rows(
        redact(documents(spark, EDGE_CASE_ROWS), model).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )


def test_detects_email_after_long_pathological_prefix(spark, model):
    text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 ann@example.org"
    for span_model in (model, None):
        (spans,) = find_pii(documents(spark, [(1, text)]), span_model, keep=[]).first()
        assert spans == [("email", len(text) - 15, len(text), True, 1.0)]


def reference_numeric_candidates(text):
    """Yield every numeric candidate span with its digit groups."""
    for first, last in combinations_with_replacement(re.finditer("[0-9]+", text), 2):
        start, end = first.start(), last.end()
        groups = re.findall("[0-9]+", text[start:end])
        n_digits = sum(map(len, groups))
        if re.fullmatch("[0-9]+([ ()./-]{1,3}[0-9]+)*", text[start:end]):
            if len(groups) == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield (start, IP, end), groups
            if 13 <= n_digits <= 19:
                yield (start, CARD, end), groups
            if 7 <= n_digits <= 15:
                yield (
                    re.search("[(+]{0,2}$", text[:start]).start(),
                    PHONE,
                    end,
                ), groups


NUMBER_FRAGMENTS = [*" .-+(xé", "7 ", "0 1 2 3 4", "18.", "4111"]


@given(st.lists(st.sampled_from(NUMBER_FRAGMENTS), max_size=30).map("".join))
@settings(database=None, deadline=None, max_examples=300)
def test_numeric_candidates_and_features_match_reference(text):
    batch = ConcatenatedTexts(["12", text])
    expected = dict(reference_numeric_candidates(text))
    for spans in batch.propose():
        for (start, kind, end), features in zip(
            spans.T, batch.features(spans), strict=True
        ):
            groups = expected.pop(
                (start - batch.offsets[1], kind, end - batch.offsets[1])
            )
            sizes = list(map(len, groups))
            shape_features = [
                len(sizes),
                sum(sizes),
                sizes[0],
                sizes[-1],
                min(sizes),
                max(sizes),
            ]
            assert list(features[6:12]) == shape_features
            assert kind != CARD or features[4] == (luhn_checksum("".join(groups)) == 0)
    assert not expected


def test_detects_full_span_of_long_local_parts_and_spaced_digits(model):
    texts = [
        f"write to {'ann.' * 30}lee [at] example [dot] org",
        "my phone: 2 1 2 5 5 5 0 1 4 2",
    ]
    actual = [
        [span for span, *_ in detections]
        for detections in detect_spans(pa.array(texts), model)
    ]
    assert actual == [[(9, EMAIL, len(texts[0]))], [(10, PHONE, len(texts[1]))]]


def test_span_ties_are_broken_by_lowest_start_kind_and_end(model):
    constant_model = replace(
        model, slope=0.0, intercept=9.0, thresholds=np.full(len(KINDS), 0.5)
    )
    actual = detect_spans(
        pa.array(["1234 567 89 123", "1234 567 89 12345 6"]), constant_model
    )
    assert [[span for span, *_ in detections] for detections in actual] == [
        [(0, PHONE, 8)],
        [(0, CARD, 17)],
    ]
