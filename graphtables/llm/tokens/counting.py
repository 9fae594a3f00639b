"""Token counting without materializing tokens, using dynamic programming memoized in a trie."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphtables.llm.common.arrays import segment_sums
from graphtables.llm.common.batches import annotate_with_setup
from graphtables.llm.tokens.lattice import (
    COUNT,
    EMPTY_PREFIX,
    MAX_SHARED_WORD_LENGTH,
    SLICE_BYTES,
    Lattice,
    PieceModel,
)

# Reset the trie once it exceeds this many nodes. Pre-tokens are sorted, so little reuse is lost.
MAX_NODES = 100_000

_CODE_POINTS = 0x110000


class CountingTrie:
    """A trie of pre-tokens. Each node is scored on creation and caches its token count."""

    def __init__(self, lattice: Lattice) -> None:
        self._extend = lattice.extend
        self._sweep = lattice.sweep
        self._children: dict[int, int] = {}
        self._forward = [EMPTY_PREFIX]

    def __len__(self) -> int:
        return len(self._forward)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count, scoring only uncached prefixes."""
        if len(pre_token) > MAX_SHARED_WORD_LENGTH:
            return deque(self._sweep(pre_token), maxlen=1).pop()[COUNT]
        children, states = self._children, self._forward
        node, path = 0, [EMPTY_PREFIX]
        for character in pre_token:
            edge = node * _CODE_POINTS + ord(character)
            if (node := children.get(edge)) is None:
                children[edge] = node = len(states)
                states.append(self._extend(path, character))
            path.append(states[node])
        return states[node][COUNT]


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    with_unigram: bool = False,
) -> DataFrame:
    """Return the `keep` columns and the full text's `n_tokens` for every row, including duplicates.

    The count matches the output length of `pieces.encode_pieces`, and is 0 for null or empty text.
    `with_unigram` adds `n_unigram_tokens`, for the segmentation with the highest total score. Each
    task deduplicates pre-tokens within its own partition, so no shuffle is needed.
    """

    def build_lattices() -> list[Lattice]:
        return list(map(Lattice, model.readings(with_unigram)))

    def count_batch(lattices: list[Lattice], texts: pa.Array) -> Iterator[np.ndarray]:
        words = lattices[0].marked_words(texts).sorted()
        for lattice in lattices:
            counts = np.fromiter(
                _count_per_pre_token(lattice, words.strings()), np.int64
            )
            yield segment_sums(counts[words.codes], words.offsets)

    fields = "n_tokens long" + ", n_unigram_tokens long" * with_unigram
    return annotate_with_setup(
        docs, build_lattices, count_batch, fields, keep, SLICE_BYTES
    )


def _count_per_pre_token(lattice: Lattice, pre_tokens: Iterable[str]) -> Iterator[int]:
    trie = CountingTrie(lattice)
    for pre_token in pre_tokens:
        if len(trie) > MAX_NODES:
            trie = CountingTrie(lattice)
        yield trie.insert(pre_token)
