"""Jobs over the link feed (``link_events``): cleaning, the current link set,
its statistics and ranking, and feed-quality reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import links as L
from ..operators import rank as R
from ..operators.anchors import anchor_words, read_index, write_index
from ..operators.history import link_ages
from ..operators.topk import top_k
from ..session import scratch_path, store
from ..sources.tables import load_table
from .ranking import top_k_ranks
from .sql import rank_iteration_sql

SNAPSHOT_CUTOFFS = ["2026-11-01 00:00:00", "2026-12-01 00:00:00", "2027-01-01 00:00:00"]

# ASCII whitespace characters for DuckDB's trim: space, tab, LF, CR, VT, FF.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def events_cte(where: str = "TRUE") -> str:
    """Valid events, their latest state per link and the current link set ``cur``."""
    return f"""
ev AS (
  SELECT event_id, trim(src, {_WS}) AS s, trim(dst, {_WS}) AS d,
         lower(trim(action, {_WS})) AS a, event_time, arrival_time, crawler
  FROM link_events WHERE {where}),
valid AS (
  SELECT DISTINCT * FROM ev
  WHERE s IS NOT NULL AND s <> '' AND d IS NOT NULL AND d <> ''
    AND event_time IS NOT NULL AND a IN ('add', 'remove')),
latest AS (
  SELECT s, d, a, event_id, event_time,
         row_number() OVER (PARTITION BY s, d ORDER BY event_time DESC, event_id DESC) AS n
  FROM valid),
cur AS (SELECT s AS src, d AS dst, event_id, event_time FROM latest WHERE n = 1 AND a = 'add')
"""


EVENTS_CTE = events_cte()

LINK_EVENT_DEDUPE_SQL = "SELECT DISTINCT * FROM link_events"
LINK_EVENT_QUARANTINE_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, trim(src, {_WS}) AS s, trim(dst, {_WS}) AS d,
                  lower(trim(action, {_WS})) AS a, event_time FROM link_events)
SELECT event_id,
       CASE WHEN s IS NULL OR s = '' THEN 'missing_src'
            WHEN d IS NULL OR d = '' THEN 'missing_dst'
            WHEN event_time IS NULL THEN 'missing_time'
            ELSE 'bad_action' END AS reason
FROM e
WHERE s IS NULL OR s = '' OR d IS NULL OR d = '' OR event_time IS NULL
   OR a IS NULL OR a NOT IN ('add', 'remove')"""
CURRENT_LINKS_SQL = f"WITH {EVENTS_CTE} SELECT src, dst, event_id, event_time FROM cur"
LATE_LINK_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT event_id, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM valid WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000::BIGINT"""
LINK_CHURN_PER_NODE_SQL = f"""WITH {EVENTS_CTE}
SELECT s AS src, count(*) FILTER (WHERE a = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE a = 'remove')::BIGINT AS removes,
       count(DISTINCT d)::BIGINT AS destinations
FROM valid GROUP BY s"""
LINK_GRAPH_STATS_SQL = f"""WITH {EVENTS_CTE},
deg AS (SELECT src, count(*) AS c FROM cur GROUP BY src)
SELECT count(*)::BIGINT AS total_nodes, coalesce(sum(c), 0)::BIGINT AS total_edges,
       max(c)::BIGINT AS max_degree, min(c)::BIGINT AS min_degree,
       (sum(c) / count(*))::DOUBLE AS avg_degree FROM deg"""
FROM_EDGES_SQL = f"""WITH {EVENTS_CTE}
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM cur GROUP BY src"""
CRAWLER_QUALITY_SQL = f"""WITH {EVENTS_CTE},
per AS (SELECT event_id, any_value(crawler) AS crawler, count(*) AS copies FROM link_events GROUP BY event_id),
bad AS ({LINK_EVENT_QUARANTINE_SQL}),
late AS (SELECT DISTINCT event_id FROM valid
         WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000::BIGINT)
SELECT crawler, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered,
       count(*) FILTER (WHERE event_id IN (SELECT event_id FROM bad))::BIGINT AS invalid,
       count(*) FILTER (WHERE event_id IN (SELECT event_id FROM late))::BIGINT AS late
FROM per GROUP BY crawler"""
APPROX_TOP_DESTINATIONS_SQL = f"""WITH {EVENTS_CTE}
SELECT d AS dst, count(DISTINCT event_id)::DOUBLE AS adds FROM valid WHERE a = 'add'
GROUP BY d ORDER BY adds DESC, dst LIMIT 20"""
RANK_LINK_GRAPH_SQL = rank_iteration_sql(
    cte=EVENTS_CTE, heads="SELECT src AS id FROM cur", edges="SELECT src, dst FROM cur"
) + "SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it)"
IN_DEGREE_OF_CURRENT_LINKS_SQL = f"""WITH {EVENTS_CTE}
SELECT dst, count(*)::BIGINT AS in_links FROM cur GROUP BY dst"""
HOURLY_LINK_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) FILTER (WHERE a = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE a = 'remove')::BIGINT AS removes
FROM valid GROUP BY 1"""
ANALYZE_LINK_GRAPH_SQL = rank_iteration_sql(
    cte=EVENTS_CTE, heads="SELECT src AS id FROM cur", edges="SELECT src, dst FROM cur"
) + """, final AS (SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it))
SELECT id, rank FROM final ORDER BY rank DESC, id LIMIT 10"""
SNAPSHOT_TOP_TEN_SQL = " UNION ALL ".join(
    "SELECT * FROM ("
    + rank_iteration_sql(
        cte=events_cte(f"event_time < TIMESTAMPTZ '{c}+00'"),
        heads="SELECT src AS id FROM cur",
        edges="SELECT src, dst FROM cur",
    )
    + f""", final AS (SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it))
SELECT TIMESTAMPTZ '{c}+00' AS snapshot,
       (row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position, id, rank
FROM final ORDER BY rank DESC, id LIMIT 10)"""
    for c in SNAPSHOT_CUTOFFS
)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "link_events")


def link_event_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dedupe_events(_events(spark, tables_dir))


def link_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that cannot be applied, written to a folder of their own."""
    return store(L.quarantine_events(_events(spark, tables_dir)), "quarantined-events")


def current_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table after the feed was merged into it."""
    table = L.link_table(spark, scratch_path(spark, "links"))
    table.merge(L.link_changes(_events(spark, tables_dir)))
    return table.read().select("src", "dst", "event_id", "event_time")


def link_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each node's current links have existed."""
    return link_ages(_events(spark, tables_dir))


def anchor_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages that each word of a link text leads to, written as an index and read back."""
    path = scratch_path(spark, "anchor-index")
    write_index(anchor_words(_events(spark, tables_dir)), rank_link_graph(spark, tables_dir), path)
    return read_index(spark, path).drop("bucket")


def late_link_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_events(_events(spark, tables_dir))


def link_churn_per_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.link_churn(_events(spark, tables_dir))


def link_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.link_set_stats(L.current_links(_events(spark, tables_dir)))


def from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.adjacency_from_links(L.current_links(_events(spark, tables_dir)))


def crawler_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.crawler_report(_events(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most-added destinations.

    Counting exactly costs one shuffle of map-side partial counts (the hot
    destination is one row per map task), which already meets the stated
    error bound with zero error.
    """
    counts = L.add_counts_per_destination(_events(spark, tables_dir))
    best = top_k(counts, 20, [F.desc("adds"), F.asc("dst")], position=None)
    return best.select("dst", F.col("adds").cast("double"))


def link_rank_graph(links: DataFrame) -> R.RankGraph:
    """Ranking graph of a link set: sources are heads, each pair one link."""
    return R.graph_from_edges(links.select(F.col("src").alias("id")), links.select("src", "dst"))


def rank_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = L.current_links(_events(spark, tables_dir))
    return R.run_ranking(link_rank_graph(links)).ranks()


def snapshot_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of the link graph as it stood at each month end."""
    events = _events(spark, tables_dir)
    parts = []
    for cutoff in SNAPSHOT_CUTOFFS:
        t = F.to_timestamp(F.lit(cutoff.replace(" ", "T") + "Z"))
        links = L.current_links(events.where(F.col("event_time") < t))
        run = R.run_ranking(link_rank_graph(links))
        parts.append(top_k_ranks(run.ranks(), 10).select(t.alias("snapshot"), "position", "id", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

