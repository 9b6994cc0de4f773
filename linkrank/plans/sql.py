"""Reference SQL (DuckDB dialect) stating what the graph reports return.

Tests run these over the same tables, registered as views under their table
names, and compare them with the Spark jobs.  The pieces below are shared
common table expressions; every exported constant is a complete query.
"""

from __future__ import annotations

# Adjacency lines split into tokens at ASCII whitespace; blank lines skipped.
ADJ_CTE = r"""
adj AS (
  SELECT file, "offset", line, t[1] AS id, t[2:] AS neighbors
  FROM (SELECT file, "offset", line,
               regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS t
        FROM adjacency_lines)
  WHERE len(t) > 0),
edges_all AS (SELECT id AS src, unnest(neighbors) AS dst FROM adj)
"""


def rank_iteration_sql(
    damping: float = 0.85, max_iter: int = 200, early_stop: bool = True, cte: str = ADJ_CTE,
    heads: str = "SELECT id FROM adj", edges: str = "SELECT src, dst FROM edges_all",
) -> str:
    """Recursive CTE ``it(k, id, rank, prev_rank)`` of every step of a run."""
    base = f"(1 - {damping}::DECIMAL(18, 15))::DOUBLE"
    stop = "AND (SELECT max(abs(rank - prev_rank)) FROM it) > 0.001" if early_stop else ""
    return f"""
WITH RECURSIVE
{cte},
g_edges AS MATERIALIZED ({edges}),
seed AS (
  SELECT id, max(r) AS rank
  FROM (SELECT id, 1.0::DOUBLE AS r FROM ({heads})
        UNION ALL SELECT src, 1.0::DOUBLE FROM g_edges
        UNION ALL SELECT dst, 0.0::DOUBLE FROM g_edges)
  GROUP BY id),
links AS MATERIALIZED (
  SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM g_edges WHERE src <> dst),
it(k, id, rank, prev_rank) AS (
  SELECT 0, id, rank, 0.0::DOUBLE FROM seed
  UNION ALL
  SELECT p.k + 1, p.id, {base} + {damping}::DOUBLE * coalesce(c.s, 0), p.rank
  FROM it p
  LEFT JOIN (SELECT dst, sum(rank / deg) AS s FROM it JOIN links ON id = src GROUP BY dst) c
    ON c.dst = p.id
  WHERE p.k < {max_iter} {stop})
"""


READ_ADJACENCY_SQL = f"WITH {ADJ_CTE} SELECT file, \"offset\", id, neighbors FROM adj"
TO_EDGES_SQL = f"WITH {ADJ_CTE} SELECT src, dst FROM edges_all WHERE src <> dst"
OUT_DEGREES_SQL = (
    f"WITH {ADJ_CTE} SELECT id, sum(len(neighbors))::BIGINT AS out_degree FROM adj GROUP BY id"
)
VERTICES_SQL = f"WITH {ADJ_CTE} SELECT id FROM adj UNION SELECT dst FROM edges_all"
IN_DEGREES_SQL = f"""WITH {ADJ_CTE}
SELECT id, sum(hit)::BIGINT AS in_degree
FROM (SELECT id, 0 AS hit FROM adj UNION ALL SELECT dst, 1 FROM edges_all) GROUP BY id"""
GRAPH_STATS_SQL = f"""WITH {ADJ_CTE}, d AS (SELECT id, sum(len(neighbors)) AS out_degree FROM adj GROUP BY id)
SELECT count(*)::BIGINT AS total_nodes, coalesce(sum(out_degree), 0)::BIGINT AS total_edges,
       max(out_degree)::BIGINT AS max_degree, min(out_degree)::BIGINT AS min_degree,
       (sum(out_degree) / count(*))::DOUBLE AS avg_degree FROM d"""
MERGED_ADJACENCY_SQL = f"""WITH {ADJ_CTE}
SELECT id, count(*)::BIGINT AS lines, list_sort(flatten(list(neighbors))) AS neighbors,
       sum(len(neighbors))::BIGINT AS out_degree FROM adj GROUP BY id"""
DANGLING_NODES_SQL = f"""WITH {ADJ_CTE},
h AS (SELECT id, sum(len(list_filter(neighbors, lambda x: x <> id))) AS c FROM adj GROUP BY id)
SELECT id, 'declared' AS kind FROM h WHERE c = 0
UNION ALL
SELECT DISTINCT dst, 'target_only' FROM edges_all WHERE dst NOT IN (SELECT id FROM adj)"""
TARGET_ONLY_NODES_SQL = f"""WITH {ADJ_CTE}
SELECT dst AS id, count(*)::BIGINT AS in_links FROM edges_all
WHERE dst NOT IN (SELECT id FROM adj) GROUP BY dst"""
SELF_LINKS_SQL = f"""WITH {ADJ_CTE}
SELECT src AS id, count(*)::BIGINT AS self_links FROM edges_all WHERE src = dst GROUP BY src"""
REPEATED_LINKS_SQL = f"""WITH {ADJ_CTE}
SELECT src, dst, count(*)::BIGINT AS occurrences FROM edges_all GROUP BY src, dst HAVING count(*) >= 2"""
REPEATED_SOURCE_NODES_SQL = f"""WITH {ADJ_CTE},
per_text AS (SELECT id, line, count(*) AS copies, sum(len(neighbors)) AS targets FROM adj GROUP BY id, line)
SELECT id, sum(copies)::BIGINT AS lines,
       sum(CASE WHEN copies >= 2 THEN copies ELSE 0 END)::BIGINT AS identical_lines,
       sum(targets)::BIGINT AS targets
FROM per_text GROUP BY id HAVING sum(copies) >= 2"""
DEGREE_HISTOGRAM_SQL = f"""WITH {ADJ_CTE}, d AS (SELECT id, sum(len(neighbors)) AS out_degree FROM adj GROUP BY id)
SELECT out_degree::BIGINT AS out_degree, count(*)::BIGINT AS nodes FROM d GROUP BY out_degree"""
IN_DEGREE_HISTOGRAM_SQL = f"""WITH d AS ({IN_DEGREES_SQL})
SELECT in_degree, count(*)::BIGINT AS nodes FROM d GROUP BY in_degree"""
TOP_OUT_DEGREE_SQL = f"""WITH d AS ({OUT_DEGREES_SQL})
SELECT (row_number() OVER (ORDER BY out_degree DESC, id))::INTEGER AS position, id, out_degree
FROM d ORDER BY out_degree DESC, id LIMIT 20"""
TOP_IN_DEGREE_SQL = f"""WITH d AS ({IN_DEGREES_SQL})
SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INTEGER AS position, id, in_degree
FROM d ORDER BY in_degree DESC, id LIMIT 20"""
ID_CASE_COLLISIONS_SQL = f"""WITH v AS ({VERTICES_SQL})
SELECT lower(id) AS folded_id, list_sort(list(id)) AS ids, count(*)::BIGINT AS members
FROM v GROUP BY lower(id) HAVING count(*) >= 2"""
RECIPROCAL_LINKS_SQL = f"""WITH {ADJ_CTE}, e AS (SELECT src, dst FROM edges_all WHERE src <> dst)
SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b,
       count(*) FILTER (WHERE src < dst)::BIGINT AS a_to_b,
       count(*) FILTER (WHERE src > dst)::BIGINT AS b_to_a
FROM e GROUP BY 1, 2
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0"""
NODES_WITHOUT_INLINKS_SQL = f"""WITH {ADJ_CTE},
d AS (SELECT id, sum(len(neighbors))::BIGINT AS out_degree FROM adj GROUP BY id)
SELECT id, out_degree FROM d
WHERE id NOT IN (SELECT dst FROM edges_all WHERE src <> dst)"""
ADJACENCY_QUARANTINE_SQL = r"""
WITH t AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok
           FROM adjacency_lines)
SELECT file, "offset", 'blank' AS reason FROM t WHERE len(tok) = 0
UNION ALL
SELECT file, "offset", 'irregular_whitespace' FROM t
WHERE len(tok) > 0 AND line <> array_to_string(tok, ' ')
UNION ALL
SELECT file, "offset", 'self_link' FROM t
WHERE len(tok) > 1 AND list_contains(tok[2:], tok[1])
UNION ALL
SELECT file, "offset", 'repeated_target' FROM t
WHERE len(tok) > 2 AND len(list_distinct(tok[2:])) < len(tok) - 1"""

INIT_RANKS_SQL = f"WITH {ADJ_CTE} SELECT DISTINCT id, 1.0::DOUBLE AS rank, 0.0::DOUBLE AS prev_rank FROM adj"

RANK_UNTIL_CONVERGED_SQL = rank_iteration_sql() + "SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it)"
RANK_TEN_STEPS_SQL = rank_iteration_sql(max_iter=10) + "SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it)"
RANK_ONE_STEP_SQL = rank_iteration_sql(max_iter=1, early_stop=False) + "SELECT id, rank, prev_rank FROM it WHERE k = 1"
STATE_ROUND_TRIP_SQL = rank_iteration_sql(max_iter=3, early_stop=False) + "SELECT id, rank, prev_rank FROM it WHERE k = 3"
COUNT_UNCONVERGED_SQL = rank_iteration_sql(max_iter=1, early_stop=False) + (
    "SELECT count(*) FILTER (WHERE abs(rank - prev_rank) > 0.001)::BIGINT AS unconverged FROM it WHERE k = 1"
)
CONVERGENCE_TRACE_SQL = rank_iteration_sql() + (
    "SELECT k::INTEGER AS iteration, count(*) FILTER (WHERE abs(rank - prev_rank) > 0.001)::BIGINT AS unconverged "
    "FROM it WHERE k >= 1 GROUP BY k"
)
_FINAL = "final AS (SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it))"
TOP_K_SQL = rank_iteration_sql() + f""", {_FINAL}
SELECT (row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position, id, rank
FROM final ORDER BY rank DESC, id LIMIT 100"""
ANALYZE_GRAPH_SQL = rank_iteration_sql() + f""", {_FINAL}
SELECT id, rank FROM final ORDER BY rank DESC, id LIMIT 10"""
RANK_SUMMARY_SQL = rank_iteration_sql() + f""", {_FINAL},
steps AS (SELECT max(k) AS n FROM it),
last AS (SELECT count(*) FILTER (WHERE abs(rank - prev_rank) > 0.001) AS moved FROM it WHERE k = (SELECT n FROM steps))
SELECT count(*)::BIGINT AS ranked_nodes, (SELECT n FROM steps)::INTEGER AS steps,
       (SELECT moved FROM last) = 0 AS converged,
       sum(rank) AS rank_sum, min(rank) AS rank_min, max(rank) AS rank_max FROM final"""
DANGLING_RANK_MASS_SQL = rank_iteration_sql() + f""", {_FINAL},
senders AS (SELECT DISTINCT src AS id FROM links)
SELECT count(*)::BIGINT AS ranked_nodes,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM senders))::BIGINT AS dangling_nodes,
       sum(rank) AS rank_sum,
       coalesce(sum(rank) FILTER (WHERE id NOT IN (SELECT id FROM senders)), 0) AS dangling_rank_sum,
       coalesce(sum(rank) FILTER (WHERE id NOT IN (SELECT id FROM senders)), 0) / sum(rank) AS dangling_share
FROM final"""
RANK_HISTOGRAM_SQL = rank_iteration_sql() + f""", {_FINAL},
b AS (SELECT greatest(floor(log2(rank / 0.15)), 0)::INTEGER AS bucket, rank FROM final)
SELECT bucket, count(*)::BIGINT AS nodes, sum(rank) AS rank_sum FROM b GROUP BY bucket"""
RANK_QUANTILES_SQL = rank_iteration_sql() + f""", {_FINAL},
o AS (SELECT rank, row_number() OVER (ORDER BY rank, id) AS n, count(*) OVER () AS total FROM final),
ps AS (SELECT unnest([0.5, 0.9, 0.99, 0.999, 1.0]) AS p)
SELECT p, (SELECT rank FROM o WHERE n = greatest(1, ceil(round(p * total, 9)))) AS rank
FROM ps, (SELECT DISTINCT total FROM o)"""
RANK_CONTRIBUTIONS_SQL = f"""WITH {ADJ_CTE},
e AS (SELECT src, dst FROM edges_all WHERE src <> dst),
c AS (SELECT src, count(*) AS c FROM e GROUP BY src)
SELECT e.src, e.dst, count(*)::BIGINT AS links, (count(*) / any_value(c.c))::DOUBLE AS share
FROM e JOIN c USING (src) GROUP BY e.src, e.dst"""
TOP_CONTRIBUTORS_SQL = rank_iteration_sql() + f""", {_FINAL},
top AS (SELECT id FROM final ORDER BY rank DESC, id LIMIT 10),
e AS (SELECT src, dst FROM g_edges WHERE src <> dst),
c AS (SELECT src, count(*) AS c FROM e GROUP BY src),
s AS (SELECT e.dst, e.src, count(*) * any_value(f.rank) / any_value(c.c) AS share
      FROM e JOIN c USING (src) JOIN final f ON f.id = e.src
      WHERE e.dst IN (SELECT id FROM top) GROUP BY e.dst, e.src),
n AS (SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY share DESC, src) AS position, src, share FROM s)
SELECT dst, position::INTEGER AS position, src, share FROM n WHERE position <= 5"""
DAMPING_SWEEP_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + rank_iteration_sql(damping=d) + f""", {_FINAL}
SELECT {d}::DOUBLE AS damping, (row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position, id, rank
FROM final ORDER BY rank DESC, id LIMIT 10)"""
    for d in (0.5, 0.85, 0.95)
)
