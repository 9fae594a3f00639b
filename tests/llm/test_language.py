"""Tests for language identification and language mixture estimation."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import pytest

from graphtables.llm import queries
from graphtables.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import collect_by_id, table

LABELED_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {"ka": "ka ki ku ta na", "lo": "lor mel sen dre ul", "ру": "да но ми ру ск"}


def make_language_text(language, count, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(count)) + " "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_language_text(language, 80, i), language)
        for language in SYLLABLES
        for i in range(1, 5)
    ]
    rows += [(0, None, "xx"), (0, "123", "yy"), (0, make_language_text("ka", 9), None)]
    return fit_language_model(documents(spark, rows, LABELED_SCHEMA))


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    result = queries.document_languages(spark, corpus_dir)
    predictions = collect_by_id(result, "held_out", "lang_pred", key="doc_id")
    labels = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "lang"))
    held_out = [i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2]
    assert sorted(i for i in labels if predictions[i][0]) == sorted(held_out)
    assert sum(predictions[i][1] == labels[i] for i in held_out) >= 0.99 * len(held_out)


def test_recovers_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    rows = [
        (1, make_language_text("ka", 70) + make_language_text("lo", 30)),
        (
            2,
            make_language_text("ру", 50).upper()
            + make_language_text("ka", 30)
            + make_language_text("lo", 20),
        ),
        (3, make_language_text("lo", 200) + make_language_text("ka", 1)),
        (4, make_language_text("ka", 100_000) + make_language_text("ру", 300_000)),
    ]
    mixtures = collect_by_id(
        identify_languages(documents(spark, rows), model), "mixture", key="doc_id"
    )
    assert dict(mixtures[1]) == pytest.approx({"ka": 0.7, "lo": 0.3}, abs=0.01)
    assert dict(mixtures[2]) == pytest.approx(
        {"ру": 0.5, "ka": 0.3, "lo": 0.2}, abs=0.01
    )
    assert dict(mixtures[3]) == {"lo": 1.0}
    assert dict(mixtures[4]) == pytest.approx({"ka": 0.25, "ру": 0.75}, abs=0.01)


def test_only_texts_without_a_letter_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = identify_languages(
        documents(spark, EDGE_CASE_ROWS), model, keep=["text"]
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, language, score, mixture in rows:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score, mixture) == ("und", 0, [])


def test_drops_unidentified_documents_and_fills_missing_labels(spark, model):
    rows = [
        (1, make_language_text("ka", 20), None),
        (2, make_language_text("lo", 20), "own"),
        (3, "42", "ka"),
    ]
    rows += [
        (4, "".join(make_language_text(language, 20) for language in SYLLABLES), "ka"),
        (5, "漢字", None),
    ]
    docs = documents(spark, rows, LABELED_SCHEMA)
    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes
    assert collect_by_id(identified_df, "lang", "score", key="doc_id") == {
        1: ("ka", "extra"),
        2: ("own", "extra"),
    }


def test_model_fit_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark,
):
    docs = table(spark, [(1, "words", None), (2, "1", None)], LABELED_SCHEMA)
    model = fit_language_model(docs)
    assert {row["lang_pred"] for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row["doc_id"] for row in drop_unidentified(docs, model).collect()] == [1]


def make_unspaced_text(start, count, seed):
    """Generate text without spaces from the 30 consecutive code points beginning at `start`."""
    return "".join(
        map(chr, random.Random(seed).choices(range(start, start + 30), k=count))
    )


def test_long_unspaced_text_outweighs_a_few_foreign_words(spark):
    rows = [
        (1, make_unspaced_text(0x4E00, 3000, 1), "signs"),
        (2, make_language_text("lo", 500), "lo"),
    ]
    model = fit_language_model(documents(spark, rows, LABELED_SCHEMA))
    unspaced = make_unspaced_text(0x4E00, 2000, 2)
    docs = documents(
        spark,
        [
            (1, make_language_text("lo", 3) + unspaced),
            (2, make_language_text("lo", 750) + unspaced),
        ],
    )
    predictions = collect_by_id(
        identify_languages(docs, model), "lang_pred", "mixture", key="doc_id"
    )
    assert predictions[1][0] == "signs" and dict(predictions[1][1])["signs"] > 0.99
    assert dict(predictions[2][1]) == pytest.approx({"signs": 0.5, "lo": 0.5}, abs=0.01)


def test_distinguishes_400_languages_and_breaks_ties_alphabetically(spark):
    scripts = {f"tag{n:03}": 0x4E00 + 30 * n for n in range(400)}
    rows = [
        (0, make_unspaced_text(start, 60, 1), lang) for lang, start in scripts.items()
    ]
    model = fit_language_model(
        documents(spark, [(0, rows[7][1], "twin"), *rows], LABELED_SCHEMA).coalesce(2)
    )
    docs = documents(
        spark,
        [(0, make_unspaced_text(scripts[lang], 20, 2), lang) for lang in scripts],
        LABELED_SCHEMA,
    )
    predictions = collect_by_id(
        identify_languages(docs, model, keep=["lang"]), "lang_pred", key="lang"
    )
    assert predictions == {lang: lang for lang in scripts}


def test_language_mixtures_match_reference_expectation_maximisation(spark):
    def char_ngrams(word):
        return [
            f" {word} "[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(word) + 3 - n)
        ]

    def make_words(lang, count):
        return ["".join(rng.choices(lang, k=4)) for _ in range(count)]

    def compute_likelihoods(word):
        probs = {
            lang: math.prod(
                0.99 * n[g] / n.total() + 0.01 / 2**17 for g in char_ngrams(word)
            )
            ** 0.25
            for lang, n in counts.items()
        }
        return {lang: prob / max(probs.values()) + 1e-4 for lang, prob in probs.items()}

    def fit_mixture(likelihoods, langs):
        weights = dict.fromkeys(langs, 1 / len(langs))
        for _ in range(100):
            marginals = [
                (w, sum(weights[lang] * w[lang] for lang in langs)) for w in likelihoods
            ]
            weights = {
                lang: weights[lang]
                * sum(w[lang] / p for w, p in marginals)
                / len(likelihoods)
                for lang in langs
            }
        return (
            sum(math.log(p) for _, p in marginals)
            - 2 * len(langs) * math.log1p(len(likelihoods)),
            weights,
        )

    # Each language is named after its alphabet, and the alphabets partially overlap.
    rng = random.Random(5)
    langs = ("abcd", "cdef", "efgh")
    train_words = {lang: make_words(lang, 600) for lang in langs}
    counts = {
        lang: Counter(
            ngram for word in train_words[lang] for ngram in char_ngrams(word)
        )
        for lang in langs
    }
    texts = [
        [w for lang in langs for w in make_words(lang, rng.choice([1, 2, 30, 70]))]
        for _ in range(12)
    ]
    model = fit_language_model(
        documents(
            spark,
            [(0, " ".join(train_words[lang]), lang) for lang in langs],
            LABELED_SCHEMA,
        )
    )
    result = identify_languages(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    for doc_id, mixture in collect_by_id(result, "mixture", key="doc_id").items():
        likelihoods = list(map(compute_likelihoods, texts[doc_id]))
        _, weights = max(
            fit_mixture(likelihoods, subset)
            for n in (1, 2, 3)
            for subset in combinations(langs, n)
        )
        assert dict(mixture) == pytest.approx(weights, abs=0.01)
