"""High-recall candidate generation and feature extraction for PII spans.

A table of numbers yields more candidates than characters, so prefix sums are computed once per
text and span features are derived from their differences.
"""

import ipaddress
import re
from collections.abc import Iterator
from itertools import batched

import numpy as np

from graphtables.llm.common.arrays import lengths_to_offsets, concat_ranges
from graphtables.llm.pii.rules import CARD, EMAIL, IP, KINDS, PHONE, Span, is_ipv4

# RE2 syntax. A text that does not match has no candidates and no strict spans.
PREFILTER_PATTERN = (
    r"[0-9@]|:[A-Fa-f]{0,4}:|(?i)[\[({]at[\])}]| at [^ ]+(?:\.[^\s]| ?[\[({]?dot)"
)

_AT = r"(?: ?@ ?| ?[\[({][Aa][Tt][\])}] ?| [Aa][Tt] )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_AT_DOMAIN = re.compile(
    rf"(?=[ @\[({{]){_AT}(?=([\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}))"
)
_REVERSED_LOCAL_PART = re.compile(r"[\w.%+-]+")
_IPV6 = re.compile(r":(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}")
_REVERSED_HEX_GROUP = re.compile(r"[0-9A-Fa-f]{0,4}")
_NUMBER = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\b\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")

# Up to three of these characters may separate the digit groups of one number.
_GAP, _LONGEST_GAP = " ()./-", 3

# Minimum and maximum digit counts for numeric candidates of each kind.
_DIGIT_COUNT_RANGES = {IP: (4, 12), CARD: (13, 19), PHONE: (7, 15)}

# Characters of context on each side of a span. Texts are separated by this many newlines.
_CONTEXT_WINDOW = 28

# Keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    EMAIL: ("email", "mail", "contact", "write", "courriel", "correo", "kontakt"),
    IP: ("ip", "host", "server", "client", "address", "adresse", "dirección"),
    CARD: ("card", "visa", "mastercard", "amex", "carte", "tarjeta", "kreditkarte"),
    PHONE: (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "téléphone",
        "teléfono",
        "telefon",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "total",
    "ref",
    "section",
)

# Characters used as features, both by their count within a span and by their presence next to it.
_PUNCTUATION = " .-/:()+@[,"

_BATCH_SIZE = 2**14


class ConcatenatedTexts:
    """Texts joined into one string. Text `i` starts at `offsets[i]`; spans use global offsets."""

    def __init__(self, texts: list[str]) -> None:
        self._text = ("\n" * _CONTEXT_WINDOW).join(["", *texts, ""])
        self.offsets = _CONTEXT_WINDOW + lengths_to_offsets(
            [len(text) + _CONTEXT_WINDOW for text in texts]
        )
        self._points = code_points = np.frombuffer(
            self._text.encode("utf-32-le"), np.uint32
        )
        self._totals = {
            char: _prefix_counts(code_points == ord(char)) for char in _PUNCTUATION
        }
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        self._digits_before = lengths_to_offsets(is_digit)
        self._digits = np.append(
            code_points[is_digit].astype(np.int8) - ord("0"), np.int8(0)
        )
        boundaries = np.flatnonzero(np.diff(is_digit)) + 1
        self._firsts, self._beyonds = boundaries.reshape(-1, 2).T.copy()
        self._lengths = np.append(self._beyonds - self._firsts, 0)
        classes = np.bincount(code_points)
        classes[classes > 0] = [
            _character_class(chr(code)) for code in np.flatnonzero(classes)
        ]
        self._classes = classes.astype(np.int8)[code_points]
        self._letters = _prefix_counts(self._classes == _character_class("a"))
        doubled = np.add(*np.divmod(2 * self._digits, 10))
        is_odd = np.arange(len(self._digits)) % 2
        luhn = [np.where(is_odd == parity, doubled, self._digits) for parity in (0, 1)]
        self._luhn = np.array(
            [lengths_to_offsets(terms) % 10 for terms in luhn], np.int8
        )
        date_candidates = np.flatnonzero(
            np.isin(code_points[self._beyonds], list(b"./-"))
        )
        is_date = np.zeros(len(self._lengths), bool)
        is_date[date_candidates] = [
            bool(_DATE.match(self._text, pos)) for pos in self._firsts[date_candidates]
        ]
        self._dates = lengths_to_offsets(is_date)

    def propose(self) -> Iterator[np.ndarray]:
        """Yield candidate spans in (3, n) batches. They overlap so a model can pick the bounds."""
        for batch in batched(self._addresses(), _BATCH_SIZE):
            yield np.array(batch).T
        yield from (spans for spans in self._numbers() if spans.size)

    def features(self, spans: np.ndarray) -> np.ndarray:
        """Return one feature row per span, encoding its kind, format and context."""
        starts, kinds, ends = spans
        first_group = np.searchsorted(self._firsts, starts)
        end_group = np.searchsorted(self._firsts, ends)
        bounds = np.column_stack([first_group, end_group]).ravel()
        has_digits = end_group > first_group
        lengths = self._lengths[: end_group.max() + 1]
        extremes = (
            ufunc.reduceat(lengths, bounds)[::2] for ufunc in (np.minimum, np.maximum)
        )
        counts = {
            char: total[ends] - total[starts] for char, total in self._totals.items()
        }
        digit_start = self._digits_before[starts]
        digit_end = self._digits_before[ends]
        luhn = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        )
        is_valid = np.where(kinds == CARD, luhn == 0, digit_end - digit_start >= 10)
        spelled_dots = np.zeros(len(kinds))
        for i in np.flatnonzero((kinds == EMAIL) | (kinds == IP)):
            value = self._text[starts[i] : ends[i]]
            is_valid[i] = value[-2:].isalpha() if kinds[i] == EMAIL else _is_ip(value)
            spelled_dots[i] = value.lower().count("dot")
        window_digits = (
            self._digits_before[ends + _CONTEXT_WINDOW]
            - self._digits_before[starts - _CONTEXT_WINDOW]
        )
        columns = [
            *(kinds == kind for kind in range(len(KINDS))),
            is_valid,
            ends - starts,
            *(end_group - first_group, digit_end - digit_start),
            *(
                has_digits * length
                for length in (lengths[first_group], lengths[end_group - 1], *extremes)
            ),
            *counts.values(),
            sum(counts[char] > 0 for char in " .-/"),
            counts["("] - counts[")"],
            np.where(has_digits, self._digits[digit_start], -1),
            self._dates[np.maximum(end_group - 2, first_group)]
            > self._dates[first_group],
            spelled_dots,
            *(self._classes[pos] for pos in (starts - 1, starts - 2, ends, ends + 1)),
            *self._cues(starts, kinds, first_group),
            window_digits - (digit_end - digit_start),
        ]
        return np.array(columns, np.float32).T

    def _addresses(self) -> Iterator[Span]:
        text, reversed_text = self._text, self._text[::-1]
        for match in _AT_DOMAIN.finditer(text):
            if local_part := _REVERSED_LOCAL_PART.match(
                reversed_text, len(text) - match.start()
            ):
                yield len(text) - local_part.end(), EMAIL, match.end(1)
        for match in _IPV6.finditer(text):
            leading_group = _REVERSED_HEX_GROUP.match(
                reversed_text, len(text) - match.start()
            )
            yield len(text) - leading_group.end(), IP, match.end()

    def _numbers(self) -> Iterator[np.ndarray]:
        """Yield every run of consecutive digit groups whose digit count is in range for a kind."""
        group_starts = self._firsts
        group_ends = self._beyonds
        offsets = lengths_to_offsets(self._lengths[:-1])
        gaps = group_starts[1:] - group_ends[:-1]
        dots = self._totals["."]
        separator_counts = sum(
            self._totals[c][group_starts[1:]] - self._totals[c][group_ends[:-1]]
            for c in _GAP
        )
        run_ids = lengths_to_offsets((gaps > _LONGEST_GAP) | (separator_counts != gaps))
        for start in range(0, len(group_starts), _BATCH_SIZE):
            groups = np.arange(start, min(start + _BATCH_SIZE, len(group_starts)))
            candidates = []
            for kind, (min_digits, max_digits) in _DIGIT_COUNT_RANGES.items():
                min_last = np.searchsorted(offsets, offsets[groups] + min_digits) - 1
                counts = (
                    np.searchsorted(offsets, offsets[groups] + max_digits, "right")
                    - 1
                    - min_last
                )
                first = np.repeat(groups, counts)
                last = concat_ranges(min_last, counts)
                starts = group_starts[first]
                ends = group_ends[last]
                mask = run_ids[first] == run_ids[last]
                if kind == IP:
                    mask &= (last - first == 3) & (dots[ends] - dots[starts] == 3)
                for _ in range(2 if kind == PHONE else 0):
                    starts = starts - np.isin(self._points[starts - 1], list(b"(+"))
                candidates.append(
                    np.array([starts, np.full(len(starts), kind), ends])[:, mask]
                )
            yield np.hstack(candidates)

    def _cues(
        self, starts: np.ndarray, kinds: np.ndarray, first_group: np.ndarray
    ) -> np.ndarray:
        """Return word distances back to a keyword for each span's kind and to a non-PII keyword.

        Only words after the previous digit count, as earlier ones may refer to another span.
        """
        after_digits = (
            np.where(first_group > 0, self._beyonds[first_group - 1], 0)
            if first_group.any()
            else 0
        )
        context_starts = np.clip(after_digits, starts - _CONTEXT_WINDOW, starts)
        with_context = np.flatnonzero(
            self._letters[starts] != self._letters[context_starts]
        )
        positions, inverse = np.unique(starts[with_context], return_inverse=True)
        table = np.zeros((len(positions), len(KINDS) + 1))
        for row, pos in zip(table, positions.tolist(), strict=True):
            words = _WORD.findall(
                _NUMBER.split(self._text[pos - _CONTEXT_WINDOW : pos])[-1].lower()
            )
            row[:] = [
                _distance_to_keyword(keywords, words)
                for keywords in (*CONTEXT_KEYWORDS.values(), NON_PII_KEYWORDS)
            ]
        distances = np.full((2, len(starts)), _CONTEXT_WINDOW)
        distances[:, with_context] = (
            table[inverse, kinds[with_context]],
            table[inverse, -1],
        )
        return distances


def _prefix_counts(mask: np.ndarray) -> np.ndarray:
    """Count the true values before each position. Integer overflow cancels out in differences."""
    return np.cumsum(np.append(False, mask), dtype=np.int16)


def _is_ip(value: str) -> bool:
    try:
        return is_ipv4(value) or bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _character_class(character: str) -> int:
    """Return an ordinal class, from clear delimiter (lowest) to clear continuation of a value."""
    if character.isspace():
        return 0
    if character.isalnum():
        return 4 + character.isdigit()
    return 1 + (character in _PUNCTUATION) + (character in "-/+@")


def _distance_to_keyword(keywords: tuple[str, ...], words: list[str]) -> int:
    return next(
        (i for i, word in enumerate(reversed(words)) if word in keywords),
        _CONTEXT_WINDOW,
    )
