"""Approximate nearest neighbour search over a k-means tree, calibrated to a target recall.

The top levels of the tree are fitted on a bounded sample, and every vector is assigned to a leaf.
Executors split oversized leaves, so the tree grows with the table. A bounded sample of queries is
then answered by brute force to determine how many leaves a query must probe to reach the target
recall. Each query is shuffled only to the cells that contain the leaves it probes.

Distance is undefined between vectors of different dimensions, so each dimension has its own tree.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, forall, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from graphtables.llm.common.arrays import from_list_array, offsets_to_segment_ids
from graphtables.llm.common.batches import map_batches
from graphtables.llm.kmeans_tree import KMeansTree, fit_tree, squared_distances
from graphtables.plans.partitioning import get_shuffle_partitions
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, top_k, union_all

# A task holds one cell of about this many vectors in memory and processes queries in batches.
CELL_ROWS = 4096
_QUERY_BATCH_SIZE = 256

# The trees are serialized with the tasks, so centroids are capped at this many values (128 MB).
TREE_VALUES = 2**24

# The multiple of the target size above which a leaf is split, and the maximum sample per split.
_SWELLING, _SPLIT_ROWS = 2, 1000

# A leaf id is its node index plus the vector dimension shifted left by this many bits.
_NODE_BITS = 32

# Each calibration step increases the number of probed leaves by this factor.
_PROBE_GROWTH_FACTOR = 1.1

# Well above the relative rounding error of `squared_distances`.
_ROUNDING_TOLERANCE = 1e-11

_NEAREST_FIRST = ("score", "vec_id")
_SUBTREE_SCHEMA = pa.schema(
    {
        "leaf": pa.int64(),
        "centres": pa.list_(pa.float64()),
        "children": pa.list_(pa.list_(pa.int32())),
    }
)


class Forest(dict):
    """Maps each vector dimension to its tree. Unsampled dimensions default to a single leaf."""

    def __missing__(self, dim: int) -> KMeansTree:
        return KMeansTree(np.zeros((1, dim)), [[]])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector. All vectors must have the same dimension."""
        dim = vectors.shape[1]
        return self[dim].leaves_of(vectors).astype(np.int64) + (dim << _NODE_BITS)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids for the query's dimension in best-bin-first order."""
        return (
            node + (len(query) << _NODE_BITS)
            for node in self[len(query)].best_bins(query)
        )


@dataclass(frozen=True)
class VectorIndex:
    """The `forest`, the materialized `rows` (`vec_id, embedding, leaf`) and row counts per leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: dict[int, int]


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query (`visits`) and the `recall` measured with it."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_size: int = 64,
) -> VectorIndex:
    """Index all valid vectors, fitting the top tree levels on at most `sample_rows` rows.

    A row is dropped if its `vec_id` is null, or if its `embedding` is null, all zeros, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
    """
    with ScratchSpace(vectors.sparkSession) as scratch:
        table = scratch.store(
            _clean_vectors(vectors), values=F.sum(F.size("embedding"))
        )
        # Allowing for half-full leaves and ancestors, a full leaf's rows need under four centroids.
        target_size = max(leaf_size, 4 * (table.metrics["values"] or 0) // TREE_VALUES)
        sample = table.rows.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
        samples_by_dim = {
            dim: _to_matrix(group["embedding"])
            for dim, group in _group_by_dimension(sample).items()
        }
        forest = Forest(
            {
                dim: fit_tree(samples_by_dim[dim], branching, leaf_size)
                for dim in samples_by_dim
            }
        )
        while True:
            table = scratch.store(
                _assign_leaves(table.rows.drop("leaf"), forest), replaces=table
            )
            sizes = dict(table.rows.groupBy("leaf").count().collect())
            needs_split = max(sizes.values(), default=0) > _SWELLING * target_size
            new_forest = needs_split and _split_oversized_leaves(
                scratch, forest, table, branching, target_size
            )
            if not new_forest:
                return VectorIndex(forest, scratch.keep(table), sizes)
            forest = new_forest


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    max_queries: int = 256,
) -> Calibration:
    """Increase the probe count until a sample of at most `max_queries` queries reaches the target
    `recall` of their exact `k` nearest neighbours, with a margin of two standard errors.
    """
    sample = (
        _clean_vectors(queries)
        .orderBy(xxhash64("vec_id", lit(1)))
        .limit(max_queries)
        .toArrow()
    )
    ground_truth = (
        _find_ground_truth_leaves(index, sample, k) if sample.num_rows else {}
    )
    if not ground_truth:
        return Calibration(1, 1.0)
    required_visits = []
    for query in sample.to_pylist():
        leaves = ground_truth.get(query["vec_id"], [])
        bins = enumerate(index.forest.best_bins(np.array(query["embedding"])), start=1)
        ranks = dict(
            islice(
                ((leaf, rank) for rank, leaf in bins if leaf in leaves),
                len(set(leaves)),
            )
        )
        required_visits.append(np.array([ranks[leaf] for leaf in leaves]))
    visits = 1
    while True:
        recalls = np.array(
            [
                np.mean(required <= visits)
                for required in required_visits
                if len(required)
            ]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            return Calibration(visits, float(recalls.mean()))
        visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Find the `k` nearest neighbours in each query's first `visits` leaves.

    Returns `query_id, rank, vec_id, score`. A query probes additional leaves until it has `k`
    candidates, and never matches its own id. `score` is the Euclidean distance in double precision,
    with ties broken by the smaller id. Queries are filtered and deduplicated as in `build_index`.
    """
    cells = _assign_cells(index.leaf_sizes)

    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            pairs = zip(
                batch["leaf"].to_pylist(), batch["salt"].to_pylist(), strict=True
            )
            cell_ids = [cells[leaf][salt % len(cells[leaf])] for leaf, salt in pairs]
            yield batch["vec_id"], batch["embedding"], batch["leaf"], cell_ids

    salted = index.rows.withColumn("salt", F.hash("vec_id"))
    cell_vectors = map_batches(
        salted, add_cell_ids, f"{index.rows.schema.toDDL()}, cell int"
    )
    # Routing is expensive relative to the data size, so Spark must not coalesce these partitions.
    repartitioned = _clean_vectors(queries).repartition(
        get_shuffle_partitions(queries.sparkSession)
    )
    routed_queries = _route_queries(index, repartitioned, cells, k, visits)
    # Sort each cell's vectors before its queries, which may not all fit in memory.
    combined = union_all([cell_vectors, routed_queries]).repartition("cell")
    combined = combined.sortWithinPartitions("cell", col("leaf").asc_nulls_last())
    schema = "query_id long, vec_id long, score double"
    candidates = map_batches(
        combined, lambda batches: _search_cells(batches, k), schema
    )
    nearest = top_k(candidates, _NEAREST_FIRST, k, per=["query_id"])
    return nearest.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    nonzero = exists("embedding", lambda x: x != 0)
    valid = vectors.select(col("vec_id").cast("long"), "embedding").where(
        finite & nonzero
    )
    return valid.dropna().groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> dict[int, pa.RecordBatch | pa.Table]:
    dims = pc.list_value_length(rows["embedding"])
    return {dim.as_py(): rows.filter(pc.equal(dims, dim)) for dim in dims.unique()}


def _assign_leaves(vectors: DataFrame, forest: Forest) -> DataFrame:
    def add_leaf_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows in (
            group for batch in batches for group in _group_by_dimension(batch).values()
        ):
            yield *rows.columns, forest.leaves_of(_to_matrix(rows["embedding"]))

    return map_batches(vectors, add_leaf_ids, f"{vectors.schema.toDDL()}, leaf long")


def _split_oversized_leaves(
    scratch: ScratchSpace,
    forest: Forest,
    assigned: MaterializedTable,
    branching: int,
    target_size: int,
) -> Forest | None:
    """Return the forest after splitting, or None if no leaf can split or it would be too large."""

    def fit_subtree(group: pa.Table) -> pa.Table:
        leaf_size = max(
            branching, target_size * group.num_rows // group["count"][0].as_py()
        )
        tree = fit_tree(_to_matrix(group["embedding"]), branching, leaf_size)
        columns = [group["leaf"][:1], [tree.centres.ravel()], [tree.children]]
        return pa.table(columns, schema=_SUBTREE_SCHEMA)

    oversized = (
        assigned.rows.groupBy("leaf")
        .count()
        .where(col("count") > _SWELLING * target_size)
    )
    members = skew_join(assigned.rows, oversized, "leaf")
    sample = top_k(members, [xxhash64("vec_id", "leaf")], _SPLIT_ROWS, per=["leaf"])
    subtrees = sample.groupBy("leaf").applyInArrow(
        fit_subtree, from_arrow_schema(_SUBTREE_SCHEMA)
    )
    subtrees = scratch.store(
        subtrees.where("size(children) > 1"), values=F.sum(F.size("centres"))
    )
    forest_size = sum(tree.centres.size for tree in forest.values())
    if not subtrees.count or forest_size + subtrees.metrics["values"] > TREE_VALUES:
        return None
    subtrees_by_dim = defaultdict(dict)
    for leaf, centres, children in zip(*subtrees.rows.toArrow().columns, strict=True):
        dim, node = divmod(leaf.as_py(), 2**_NODE_BITS)
        centres = centres.values.to_numpy().reshape(-1, dim)
        subtrees_by_dim[dim][node] = KMeansTree(centres, children.as_py())
    return Forest(
        forest
        | {dim: forest[dim].grafted(subtrees_by_dim[dim]) for dim in subtrees_by_dim}
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        from_list_array(embeddings)[1].astype(np.float64).reshape(len(embeddings), -1)
    )


def _blocks(rows: pa.RecordBatch | pa.Table, size: int) -> Iterator[pa.RecordBatch]:
    return (rows.slice(start, size) for start in range(0, rows.num_rows, size))


def _find_ground_truth_leaves(
    index: VectorIndex, queries: pa.Table, k: int
) -> dict[int, list[int]]:
    """Map each query id to the leaves that contain its exact nearest neighbours."""

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        queries_by_dim = _group_by_dimension(queries)
        groups = (
            group for batch in batches for group in _group_by_dimension(batch).values()
        )
        for rows in (block for group in groups for block in _blocks(group, CELL_ROWS)):
            vectors = _to_matrix(rows["embedding"])
            for query_batch in _blocks(
                queries_by_dim.get(vectors.shape[1], queries[:0]), _QUERY_BATCH_SIZE
            ):
                approx = squared_distances(
                    _to_matrix(query_batch["embedding"]), vectors
                )
                query_ids, indices, scores = _exact_top_k(
                    query_batch, rows["vec_id"], vectors, approx, k
                )
                yield query_ids, rows["vec_id"].take(indices), scores, rows[
                    "leaf"
                ].take(indices)

    candidates = map_batches(
        index.rows,
        brute_force_search,
        "query_id long, vec_id long, score double, leaf long",
    )
    nearest = top_k(candidates, _NEAREST_FIRST, k, per=["query_id"])
    return dict(nearest.groupBy("query_id").agg(collect_list("leaf")).collect())


def _assign_cells(leaf_sizes: dict[int, int]) -> dict[int, range]:
    """Map each leaf to its cell ids. Small adjacent leaves share one; large leaves span several."""
    cells, next_cell, capacity, dim = {}, 0, 0, None
    for leaf, size in sorted(leaf_sizes.items()):
        num_cells = math.ceil(size / CELL_ROWS)
        if size > capacity or leaf >> _NODE_BITS != dim:
            next_cell = next_cell + num_cells
            capacity = CELL_ROWS
            dim = leaf >> _NODE_BITS
        cells[leaf], capacity = range(next_cell - num_cells, next_cell), capacity - size
    return cells


def _route_queries(
    index: VectorIndex, queries: DataFrame, cells: dict[int, range], k: int, visits: int
) -> DataFrame:
    """Replicate each query for every `cell` it probes, with the `leaves` to search in that cell."""
    forest, sizes = index.forest, index.leaf_sizes

    def plan_probes(query: np.ndarray) -> dict[int, list[int]]:
        bins = forest.best_bins(query)
        leaves = list(islice(bins, visits))
        # Require k + 1 rows, since one of them may be the query itself.
        while sum(sizes.get(leaf, 0) for leaf in leaves) <= k and (
            extra := list(islice(bins, 1))
        ):
            leaves += extra
        leaves_by_cell = defaultdict(list)
        for leaf in leaves:
            for cell in cells.get(leaf, ()):
                leaves_by_cell[cell].append(leaf)
        return leaves_by_cell

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for i, query in enumerate(batch["embedding"]):
                probes = plan_probes(query.values.to_numpy().astype(np.float64))
                yield *batch.take(np.full(len(probes), i)).columns, list(probes), list(
                    probes.values()
                )

    return map_batches(
        queries,
        route_batches,
        f"{queries.schema.toDDL()}, cell int, leaves array<long>",
    )


def _search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Sequence]:
    current_cell, vector_batches = None, []
    for batch in batches:
        keys = 2 * batch["cell"].to_numpy().astype(np.int64) + np.asarray(
            batch["leaf"].is_null()
        )
        for start, stop in pairwise([0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]):
            cell, are_queries = divmod(keys[start], 2)
            if cell != current_cell:
                current_cell, vector_batches = cell, []
            if not are_queries:
                vector_batches.append(batch[start:stop])
            elif vector_batches:
                yield from _search_cell(
                    pa.concat_batches(vector_batches), batch[start:stop], k
                )


def _search_cell(
    cell: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> Iterator[Sequence]:
    """Compare the vectors in each leaf of a cell with the queries that probe that leaf."""
    vectors = _to_matrix(cell["embedding"])
    leaves, starts = np.unique(cell["leaf"].to_numpy(), return_index=True)
    for query_batch in _blocks(queries, _QUERY_BATCH_SIZE):
        query_vectors = _to_matrix(query_batch["embedding"])
        offsets, probed_leaves = from_list_array(query_batch["leaves"])
        query_indices = offsets_to_segment_ids(offsets)
        approx = np.full((len(query_vectors), len(vectors)), np.inf)
        for leaf, (start, stop) in zip(
            leaves, pairwise([*starts, len(vectors)]), strict=True
        ):
            selected = query_indices[probed_leaves == leaf]
            approx[selected, start:stop] = squared_distances(
                query_vectors[selected], vectors[start:stop]
            )
        query_ids, indices, scores = _exact_top_k(
            query_batch, cell["vec_id"], vectors, approx, k
        )
        yield query_ids, cell["vec_id"].take(indices), scores


def _exact_top_k(
    queries: pa.RecordBatch,
    vec_ids: pa.Array,
    vectors: np.ndarray,
    rough: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query ids, row indices and exact distances for each query's `k` nearest `vectors`.

    `rough` holds approximate squared distances (infinite if not probed), used only to shortlist.
    """
    ids = vec_ids.to_numpy()
    max_sq_norm = np.square(vectors).sum(axis=1).max()
    kth, results = min(k, len(ids)) - 1, []
    query_rows = zip(
        queries["vec_id"].to_pylist(),
        _to_matrix(queries["embedding"]),
        rough,
        strict=True,
    )
    for query_id, query, approx in query_rows:
        approx[ids == query_id] = np.inf
        cutoff = np.partition(approx, kth)[kth] + _ROUNDING_TOLERANCE * (
            max_sq_norm + query @ query
        )
        candidates = np.flatnonzero((approx <= cutoff) & (approx < np.inf))
        exact = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        nearest = np.lexsort([ids[candidates], exact])[:k]
        results.append(
            (np.full(len(nearest), query_id), candidates[nearest], exact[nearest])
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]
