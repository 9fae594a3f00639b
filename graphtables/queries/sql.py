"""Shared common table expressions (CTEs) for the queries' DuckDB SQL statements.

A graph is always defined as `v(id, ...)` and `e(src, dst, ...)`.
"""

VALID_ENDPOINTS_PREDICATE = "src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)"

LINK_GRAPH = f"""
v AS (SELECT id, min(title) AS title FROM articles WHERE id IS NOT NULL GROUP BY id),
e AS (SELECT src, dst FROM links WHERE {VALID_ENDPOINTS_PREDICATE})"""

_VALUED_VERTICES = (
    "v AS (SELECT id, max(value) AS value FROM valued_vertices GROUP BY id)"
)

VALUED_GRAPH = f"""
{_VALUED_VERTICES},
e AS (SELECT * FROM weighted_edges WHERE {VALID_ENDPOINTS_PREDICATE})"""

COST_GRAPH = f"""
{_VALUED_VERTICES},
e AS (SELECT * FROM weighted_edges WHERE weight >= 0 AND {VALID_ENDPOINTS_PREDICATE})"""

FRIEND_GRAPH = f"""
v AS (SELECT * FROM people),
recorded AS (
  SELECT src, dst FROM relationships
  WHERE relationship = 'friend' AND src <> dst AND {VALID_ENDPOINTS_PREDICATE}),
e AS (SELECT * FROM (SELECT src, dst FROM recorded UNION SELECT dst, src FROM recorded))"""

DEGREES = """
degrees AS (
  SELECT id,
         (SELECT count(*) FROM e WHERE dst = id) AS in_degree,
         (SELECT count(*) FROM e WHERE src = id) AS out_degree
  FROM v)"""

LATEST_CHANGES = """
valid AS (
  SELECT DISTINCT * FROM link_changes
  WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY src, dst) AS changes FROM valid
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

LOWEST_VERTEX = "SELECT id FROM v ORDER BY id LIMIT 1"
MOST_LINKED_VERTEX = "SELECT id FROM degrees ORDER BY in_degree DESC, id LIMIT 1"

BEST_PATHS = f"""
best(id, cost, hops, path) USING KEY (id) AS (
  SELECT id, 0::BIGINT, 0::BIGINT, [id] FROM ({LOWEST_VERTEX})
  UNION ALL
  SELECT offer.id, offer.route.cost, offer.route.hops, offer.route.path
  FROM (SELECT dst AS id,
               min({{'cost': cost + weight, 'hops': hops + 1, 'path': path || [dst]}}) AS route
        FROM best JOIN e ON src = id GROUP BY dst) offer
  LEFT JOIN recurring.best held ON held.id = offer.id
  WHERE held.id IS NULL
     OR offer.route < {{'cost': held.cost, 'hops': held.hops, 'path': held.path}})"""


def costs(
    name: str, sources: str = LOWEST_VERTEX, edges: str = "e", predicate: str = "true"
) -> str:
    """Build CTE `name(origin, id, cost)`: per-source shortest-path costs satisfying `predicate`."""
    return f"""
{name}(origin, id, cost) USING KEY (origin, id) AS (
  SELECT DISTINCT id, id, 0::BIGINT FROM ({sources})
  UNION ALL
  SELECT offer.*
  FROM (SELECT origin, dst AS id, min(cost + weight) AS cost
        FROM {name} JOIN {edges} ON src = id GROUP BY origin, dst) offer
  LEFT JOIN recurring.{name} held ON held.origin = offer.origin AND held.id = offer.id
  WHERE (held.id IS NULL OR offer.cost < held.cost) AND {predicate})"""


def max_propagation_sql(vertex_values: str, edges: str) -> str:
    """Build CTE `spread(id, value)`: the maximum non-null value at or upstream of each id."""
    return f"""
spread(id, value) USING KEY (id) AS (
  SELECT id, max(value) FROM {vertex_values} WHERE value IS NOT NULL GROUP BY id
  UNION ALL
  SELECT offer.*
  FROM (SELECT dst AS id, max(value) AS value
        FROM spread JOIN {edges} ON src = id GROUP BY dst) offer
  LEFT JOIN recurring.spread held ON held.id = offer.id
  WHERE held.id IS NULL OR offer.value > held.value)"""


def pagerank_sql(
    name: str = "ranks",
    edges: str = "e",
    weight: str = "1",
    restart: str = "1",
    reset_probs: str = "0.15",
    max_iters: str = "10",
) -> str:
    """Build the PageRank CTEs.

    `name(p, iteration, id, pagerank)` holds the normalized ranks, and `name_steps` holds the
    unnormalized ranks for every iteration.
    """
    return f"""
{name}_shares AS (
  SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share FROM {edges}),
{name}_steps(p, iteration, id, restart, r) AS (
  SELECT unnest([{reset_probs}])::DOUBLE, 0, id, ({restart})::DOUBLE, ({restart})::DOUBLE FROM v
  UNION ALL
  SELECT s.p, s.iteration + 1, s.id, s.restart, s.p * s.restart + (1 - s.p) * coalesce(inflow, 0)
  FROM {name}_steps s
  LEFT JOIN (SELECT p, dst, sum(r * share) AS inflow
             FROM {name}_steps JOIN {name}_shares ON src = id GROUP BY p, dst) arriving
         ON arriving.p = s.p AND arriving.dst = s.id
  WHERE s.iteration < greatest({max_iters})),
{name} AS (
  SELECT p, iteration, id, r / avg(r) OVER (PARTITION BY p, iteration) AS pagerank
  FROM {name}_steps WHERE iteration IN ({max_iters}))"""


RANK_ORDER = "ORDER BY round(pagerank, 6) DESC, id"

PAGERANK_SWEEP = f"""
{pagerank_sql(reset_probs="0.15, 0.30, 0.45", max_iters="5, 10, 15")},
sweep AS (
  SELECT dense_rank() OVER (ORDER BY p, iteration)::INT AS setting,
         p AS reset_prob, iteration AS max_iter,
         row_number() OVER (PARTITION BY p, iteration {RANK_ORDER})::INT AS position, id, pagerank
  FROM ranks)"""


def file_lines_sql(table: str) -> str:
    """Build a subquery that simulates writing `line` values to text files and reading them back."""
    return rf"""(
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '\r$', ''), '\r\n|\r|\n')) AS line
  FROM {table})"""


def table_lines_sql(table: str) -> str:
    """Build a subquery that strips one trailing CR from each line."""
    return rf"(SELECT line_id, regexp_replace(line, '\r$', '') AS line FROM {table})"


def split_lines_sql(lines: str, first_col: str, second_col: str) -> str:
    """Build a subquery that splits each line at its first tab, dropping lines without one."""
    return f"""(
  SELECT *, split_part(line, chr(9), 1) AS {first_col}, line[strpos(line, chr(9)) + 1:] AS {second_col}
  FROM {lines} WHERE contains(line, chr(9)))"""


VERTEX_FILES = split_lines_sql(file_lines_sql("article_lines"), "id", "title")
EDGE_FILES = split_lines_sql(file_lines_sql("link_lines"), "src", "dst")
