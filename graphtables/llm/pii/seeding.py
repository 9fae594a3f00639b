"""Synthetic PII training data for an unlabelled corpus.

Randomly generated identifiers and hard negatives are inserted between words from the corpus. The
model learns formats from the synthetic values and typical context from the real text.
"""

import math
import re
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from graphtables.llm.common.batches import map_text_batches
from graphtables.llm.common.fitting import SampleLimits, sample_labelled_docs
from graphtables.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from graphtables.llm.pii.rules import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    extract_digits,
    luhn_checksum,
)
from graphtables.plans.scratch import ScratchSpace

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Template placeholders: `#` is a digit, `N` a digit from 2 to 9, `B` a number up to 255, `H` hex
# digits, `W` a corpus word, `T` a top-level domain, and `Y`, `M`, `D` the year, month and day.
_FORMATS = {
    EMAIL: (
        *("W@W.T", "W.W@W.T", "W.##@W#.W.T", "W_W+W@W-W.T", "W @ W.T"),
        *("W [at] W [dot] T", "W.W(at)W.T", "W[at]W[dot]T", "W at W dot T"),
    ),
    IP: ("B.B.B.B", "B.B.B.B", "1##.B.B.B", "H:H:H:H:H:H:H:H", "H:H::H", "H:H:H::H:H"),
    CARD: (
        *(
            "4###############",
            "5###############",
            "37#############",
            "6011############",
        ),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "34## ###### #####",
        ),
    ),
    PHONE: (
        *(
            "+1 (###) N##-####",
            "+1-N##-N##-####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
        ),
        *(
            "+N##########",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0# ## ## ## ##",
        ),
        *("0### #######", "(0##) #### ####", "+N## ### ### ###"),
    ),
}

# Number formats that count as PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    CARD: ("################", "#### #### #### ####"),
    PHONE: ("N##N######", "N##-####", "N # # N # # # # # #"),
}

_HARD_NEGATIVE_FORMATS = (
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "M:D:D",
        "Y-Y",
        "(Y) ##-###",
        "Y Y Y Y",
    ),
    *(
        "#.#.####.###",
        "v#.#.#.#",
        "#.#.#.#.#.#.#",
        "N##.B.N##.9##",
        "##.###.###,##",
        "#.########",
    ),
    *(
        "N ### ###",
        "## ### ### ###",
        "978-#-###-#####-#",
        "1#########",
        "1############",
        "#######",
    ),
    *("B B B B B B B B B", "## ## ## ## ## ## ## ##", "####################"),
    *(
        "HHHHHHHHHH",
        "a#########fH",
        "W################",
        "#####-####",
        "+#.####### -##.######",
    ),
    *("W at W.T", "W@#.#.#", "##:##:##:##:##:##", "-##.###### ##.######", "+N### ###"),
    *("##.# ##.# ##.# ##.#", "#,###,###.##"),
    *(template for formats in _AMBIGUOUS_FORMATS.values() for template in formats),
)

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "info")
_OPENERS = ("", "", "", "", '"', "<")
_CLOSERS = ("", "", "", "", ".", ",", "!", '"', "*", ";")
_PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]{1,20}[.,]?(?!\S)")


def generate_synthetic_annotations(
    docs: DataFrame, num_examples: int = 6000, max_docs: int = 500
) -> DataFrame:
    """Generate about `num_examples` short `text, spans` rows from up to `max_docs` sampled docs."""
    limits = SampleLimits(rows=max_docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(
            sample_labelled_docs(docs.select("text", lit(0).alias("label")), limits)
        )
        examples_per_doc = math.ceil(num_examples / max(sample.count, 1))

        def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                for doc in batch.to_pylist():
                    rng = Random(doc["draw"])
                    words = _PLAIN_WORD.findall(doc["text"] or "") or ["text"]
                    yield list(
                        zip(
                            *(
                                generate_annotated_example(words, rng)
                                for _ in range(examples_per_doc)
                            )
                        )
                    )

        return map_text_batches(
            scratch.keep(sample),
            generate_examples,
            f"text string, spans {SPANS_TYPE}",
            ["draw"],
        )


def generate_annotated_example(
    words: list[str], rng: Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a text mixing `words` with synthetic values, and its `(kind, start, end)` PII spans."""

    def sample_context(min_words: int) -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.randint(min_words, 6)]
        )

    text, spans = sample_context(0), []
    for _ in range(rng.randint(1, 3)):
        kind, keyword, value = _sample_value(words, rng)
        if keyword:
            text += rng.choice((keyword, keyword.title(), keyword.upper()))
            text += rng.choice((" ", ": ", ". "))
            text += rng.choice(("", "", f"{rng.choice(words)[:6]} "))
        text += rng.choice(_OPENERS)
        if kind is not None:
            spans.append((KINDS[kind], len(text), len(text) + len(value)))
        text += (
            value
            + rng.choice(_CLOSERS)
            + rng.choice("   \n")
            + sample_context(int(kind is None))
        )
    return text.rstrip(), spans


def _sample_value(words: list[str], rng: Random) -> tuple[int | None, str, str]:
    """Sample a kind (None for a hard negative), a context keyword (possibly empty) and a value."""
    has_keyword = rng.random() < 0.4
    if rng.random() < 0.5:
        keyword = rng.choice(NON_PII_KEYWORDS) if has_keyword else ""
        return (
            None,
            keyword,
            _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), words, rng),
        )
    kind = rng.choice(list(_FORMATS))
    keyword = rng.choice(CONTEXT_KEYWORDS[kind]) if has_keyword else ""
    if has_keyword and kind in _AMBIGUOUS_FORMATS and rng.random() < 0.3:
        return (
            kind,
            keyword,
            _fill_template(rng.choice(_AMBIGUOUS_FORMATS[kind]), words, rng),
        )
    value = _fill_template(rng.choice(_FORMATS[kind]), words, rng)
    if kind == CARD:
        value = value[:-1] + str(-luhn_checksum(extract_digits(value)[:-1] + "0") % 10)
    return kind, keyword, value


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "B": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: rng.choice(words).rstrip(".,"),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "Y": lambda: rng.randint(1950, 2049),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
