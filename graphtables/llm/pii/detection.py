"""Detect and redact PII using strict rules and a boosted-tree classifier over candidate spans."""

from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from graphtables.llm.common.arrays import from_list_array, to_list_array
from graphtables.llm.common.batches import annotate, column, map_text_batches
from graphtables.llm.common.fitting import CsrMatrix, fit_logistic, sigmoid
from graphtables.llm.pii.boosting import BoostedTrees, fit_trees
from graphtables.llm.pii.candidates import PREFILTER_PATTERN, ConcatenatedTexts
from graphtables.llm.pii.rules import KINDS, Span, find_strict_spans

SPAN_FIELDS = "kind: string, start: int, end: int, strict: boolean, probability: double"

# One in this many annotated texts is held out from training for calibration.
_CALIBRATION_FOLDS = 4

_SCORING_BATCH_SIZE = 4096

Finding = tuple[Span, bool, float]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is an exact span of its kind."""
        # Many candidates have identical features, so deduplicate the rows before scoring.
        packed = pa.py_buffer(np.ascontiguousarray(rows))
        keys = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, packed]
        )
        keys = keys.dictionary_encode().indices.to_numpy()
        unique_indices = np.zeros(keys.max() + 1, int)
        unique_indices[keys] = np.arange(len(rows))
        batches = np.array_split(
            unique_indices, len(unique_indices) // _SCORING_BATCH_SIZE + 1
        )
        margins = np.concatenate([self.trees.margins(rows[batch]) for batch in batches])
        return sigmoid(self.slope * margins + self.intercept)[keys]


def fit_span_model(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 60_000
) -> SpanModel | None:
    """Train a span classifier on `text` and its annotated `spans` (`kind, start, end`).

    The input can come from `generate_synthetic_annotations`. Training uses a sample of at most
    `max_candidates` labelled candidates. Held-out texts are used to calibrate margins to
    probabilities and to pick, per kind, the lowest threshold of at least 0.5 that reaches
    `precision`. Returns None if there is too little data, in which case only strict rules apply.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (columns for batch in batches for columns in _label_candidates(batch))

    texts = annotated.select("text", "spans", xxhash64("text").alias("draw"))
    schema = (
        "draw long, start int, kind int, end int, label boolean, features array<float>"
    )
    candidates = map_text_batches(texts, label_batches, schema, ["spans", "draw"])
    sample = (
        candidates.orderBy("draw", "start", "kind", "end")
        .limit(max_candidates)
        .toArrow()
    )
    is_holdout = sample["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    if is_holdout.all() or not is_holdout.any():
        return None
    features = from_list_array(sample["features"])[1].reshape(sample.num_rows, -1)
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()[is_holdout]
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])

    margins, labels = trees.margins(features[is_holdout]), labels[is_holdout]
    margin_matrix = CsrMatrix(
        np.arange(len(margins) + 1), np.zeros(len(margins), int), margins, 1
    )
    (slope,), intercept = fit_logistic(margin_matrix, labels, l2=1.0)
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        _find_min_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(KINDS))
    ]
    return SpanModel(trees, slope, intercept, np.array(thresholds))


def find_pii(
    docs: DataFrame, model: SpanModel | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the PII `spans` in each row's full text, duplicates included.

    Spans have `kind, start, end`, with offsets in code points, and are sorted by start, then kind.
    Rule matches are marked `strict` and have `probability` 1. The model adds candidates that reach
    their kind's threshold, unless a higher-probability candidate overlaps them or a strict span
    covers them. Ties are broken by start, then kind, then end, all ascending. Null or empty text
    has no spans.
    """

    def detect_batch(texts: pa.Array) -> Sequence:
        spans = [
            [
                (KINDS[kind], start, end, *metadata)
                for (start, kind, end), *metadata in findings
            ]
            for findings in detect_spans(texts, model)
        ]
        return [spans]

    return annotate(docs, detect_batch, f"spans array<struct<{SPAN_FIELDS}>>", keep)


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Replace each `find_pii` span with a placeholder like `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> Sequence:
        return [list(map(_redact_text, texts.to_pylist(), detect_spans(texts, model)))]

    redacted = annotate(docs, redact_batch, "text string", docs.columns)
    return redacted.select(*map(column, docs.columns))


def detect_spans(texts: pa.Array, model: SpanModel | None) -> list[list[Finding]]:
    """Return the `(span, strict, probability)` findings for each text in a batch."""
    matched_rows = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    )
    matched_texts = dict(
        zip(matched_rows.tolist(), texts.take(matched_rows).to_pylist(), strict=True)
    )
    predictions = {row: [] for row in matched_texts}
    if model and matched_texts:
        concatenated = ConcatenatedTexts(list(matched_texts.values()))
        for spans in concatenated.propose():
            probs = model.probabilities(concatenated.features(spans))
            accepted = probs >= model.thresholds[spans[1]]
            row_spans = _to_row_spans(concatenated, spans[:, accepted])
            for prob, (row, span) in zip(
                probs[accepted].tolist(), row_spans, strict=True
            ):
                predictions[matched_rows[row]].append((prob, span))
    return [
        (
            _resolve_findings(matched_texts[row], predictions[row])
            if row in matched_texts
            else []
        )
        for row in range(len(texts))
    ]


def _resolve_findings(
    text: str, predictions: list[tuple[float, Span]]
) -> list[Finding]:
    strict_spans = find_strict_spans(text)
    starts = [start for start, _, _ in strict_spans]
    max_ends = [0, *accumulate((end for _, _, end in strict_spans), max)]
    findings = [(span, True, 1.0) for span in strict_spans]
    covered = bytearray(len(text))
    for prob, (start, kind, end) in sorted(
        predictions, key=lambda entry: (-entry[0], entry[1])
    ):
        if not any(covered[start:end]):
            covered[start:end] = b"\x01" * (end - start)
            if max_ends[bisect(starts, start)] < end:
                findings.append(((start, kind, end), False, prob))
    return sorted(findings)


def _redact_text(text: str | None, findings: list[Finding]) -> str | None:
    if not findings:
        return text
    parts, cursor = [], 0
    for (start, kind, end), _, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"<{KINDS[kind].upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _to_row_spans(
    concatenated: ConcatenatedTexts, spans: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Convert global spans to `(row, span)` pairs with offsets relative to that row's text."""
    rows = np.searchsorted(concatenated.offsets, spans[0], "right") - 1
    local_spans = spans - np.outer([1, 0, 1], concatenated.offsets[rows])
    return zip(rows.tolist(), map(tuple, local_spans.T.tolist()), strict=True)


def _label_candidates(rows: pa.RecordBatch) -> Iterator[Sequence]:
    concatenated = ConcatenatedTexts(rows["text"].fill_null("").to_pylist())
    true_spans = [
        {(span["start"], span["kind"], span["end"]) for span in spans or () if span}
        for spans in rows["spans"].to_pylist()
    ]
    for spans in concatenated.propose():
        row_spans, features = list(
            _to_row_spans(concatenated, spans)
        ), concatenated.features(spans)
        labels = [
            (start, KINDS[kind], end) in true_spans[row]
            for row, (start, kind, end) in row_spans
        ]
        row_indices, local_spans = zip(*row_spans, strict=True)
        feature_lists = to_list_array(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        yield rows["draw"].take(list(row_indices)), *zip(
            *local_spans, strict=True
        ), labels, feature_lists


def _find_min_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold reaching `precision`, or infinity to use only strict rules."""
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return threshold
    return np.inf
