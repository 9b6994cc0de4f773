"""Jobs that combine ranks with page metadata from the fetch log (``page_nodes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hosts import normalize_host, normalize_lang
from ..operators import graph as G
from ..operators import rank as R
from ..operators.merge import KeyedTable
from ..operators.topk import top_k_per_group
from ..session import scratch_path
from ..sources.tables import load_table
from .graph_reports import adjacency
from .sql import ADJ_CTE, rank_iteration_sql

# Latest fetch per page with host and language normalised (DuckDB).
META_CTE = r"""
pm AS (
  SELECT id, host, lang, fetched_at, http_status, title,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS n
  FROM page_nodes),
meta AS (
  SELECT id,
         nullif(regexp_replace(lower(trim(host, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '[.]$', ''), '') AS host,
         lower(lang) AS lang, fetched_at, http_status, title
  FROM pm WHERE n = 1)
"""
LATEST_PAGE_META_SQL = f"WITH {META_CTE} SELECT id, host, lang, fetched_at, http_status, title FROM meta"
_RANKED = (
    rank_iteration_sql(cte=ADJ_CTE + "," + META_CTE)
    + ", final AS (SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it)),"
    + " rm AS (SELECT f.id, f.rank, m.host, m.lang, m.http_status FROM final f LEFT JOIN meta m USING (id))"
)
RANKS_WITH_META_SQL = _RANKED + " SELECT id, rank, host, lang, http_status FROM rm"
HOST_RANK_TOTALS_SQL = _RANKED + """
SELECT host, count(*)::BIGINT AS pages, sum(rank) AS rank_sum, max(rank) AS rank_max
FROM rm WHERE host IS NOT NULL GROUP BY host"""
TOP_K_PER_HOST_SQL = _RANKED + """,
n AS (SELECT host, row_number() OVER (PARTITION BY host ORDER BY rank DESC, id) AS position, id, rank
      FROM rm WHERE host IS NOT NULL)
SELECT host, position::INTEGER AS position, id, rank FROM n WHERE position <= 3"""
LANG_RANK_SUMMARY_SQL = _RANKED + """
SELECT lang, count(*)::BIGINT AS pages, sum(rank) AS rank_sum, sum(rank) / count(*) AS rank_avg
FROM rm GROUP BY lang"""
UNMATCHED_NODES_SQL = f"""WITH {ADJ_CTE},
v AS (SELECT id FROM adj UNION SELECT dst FROM edges_all),
p AS (SELECT DISTINCT id FROM page_nodes)
SELECT id, 'graph_only' AS side FROM v WHERE id NOT IN (SELECT id FROM p)
UNION ALL
SELECT id, 'meta_only' FROM p WHERE id NOT IN (SELECT id FROM v)"""
HOST_LINKS_SQL = f"""WITH {ADJ_CTE}, {META_CTE}
SELECT a.host AS src_host, b.host AS dst_host, count(*)::BIGINT AS links
FROM edges_all e JOIN meta a ON a.id = e.src JOIN meta b ON b.id = e.dst
WHERE e.src <> e.dst AND a.host IS NOT NULL AND b.host IS NOT NULL
GROUP BY 1, 2"""
BROKEN_LINK_TARGETS_SQL = _RANKED + """,
inl AS (SELECT dst AS id, count(*) AS in_links FROM edges_all WHERE src <> dst GROUP BY dst)
SELECT m.id, m.http_status, inl.in_links::BIGINT AS in_links, f.rank
FROM meta m JOIN inl USING (id) JOIN final f USING (id)
WHERE m.http_status >= 400"""
_HOST_GRAPH_CTE = (
    ADJ_CTE
    + ","
    + META_CTE
    + """,
hl AS (
  SELECT a.host AS src, b.host AS dst, count(*) AS links
  FROM edges_all e JOIN meta a ON a.id = e.src JOIN meta b ON b.id = e.dst
  WHERE e.src <> e.dst AND a.host IS NOT NULL AND b.host IS NOT NULL AND a.host <> b.host
  GROUP BY 1, 2),
host_heads AS (SELECT DISTINCT m.host AS id FROM adj JOIN meta m USING (id) WHERE m.host IS NOT NULL),
host_edges AS (SELECT src, dst FROM (SELECT src, dst, unnest(range(links)) AS i FROM hl))"""
)
HOST_RANK_SQL = (
    rank_iteration_sql(cte=_HOST_GRAPH_CTE, heads="SELECT id FROM host_heads", edges="SELECT src, dst FROM host_edges")
    + "SELECT id AS host, rank FROM it WHERE k = (SELECT max(k) FROM it)"
)


def latest_meta(pages: DataFrame, columns: tuple[str, ...] = ("host", "lang", "fetched_at", "http_status")) -> DataFrame:
    """Per page id, the given columns of the newest fetch, with host and language normalised.

    ``max_by`` over the fetch time aggregates partially on the map side, so a
    page fetched many times (or a host holding many pages) costs one row per
    map task before the shuffle.  Only the given columns are read and moved.
    """
    newest = F.max_by(F.struct(*columns), F.col("fetched_at"))
    normal = {"host": normalize_host, "lang": normalize_lang}
    values = [normal.get(name, lambda column: column)(F.col(f"m.{name}")).alias(name) for name in columns]
    return pages.groupBy("id").agg(newest.alias("m")).select("id", *values)


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_meta(load_table(spark, tables_dir, "page_nodes"))


def latest_page_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page table after the fetch log was merged into it, a later fetch winning; titles included."""
    fetches = load_table(spark, tables_dir, "page_nodes")
    columns = ["id", normalize_host("host").alias("host"), normalize_lang("lang").alias("lang"), "fetched_at", "http_status", "title"]
    table = KeyedTable(spark, scratch_path(spark, "page-table"), keys=["id"], order=["fetched_at"])
    table.merge(fetches.select(*columns, F.lit(False).alias("deleted")))
    return table.read()


def attach_meta(ranks: DataFrame, meta: DataFrame) -> DataFrame:
    """``id, rank, host, lang, http_status`` for every ranked node (nulls without metadata)."""
    return ranks.join(meta.select("id", "host", "lang", "http_status"), "id", "left")


def _ranks_with_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = R.rank_until_converged(adjacency(spark, tables_dir)).ranks()
    return attach_meta(ranks, _meta(spark, tables_dir))


def ranks_with_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranks_with_meta(spark, tables_dir).select("id", "rank", "host", "lang", "http_status")


def host_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rm = _ranks_with_meta(spark, tables_dir).where(F.col("host").isNotNull())
    return rm.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("rank_max")
    )


def top_k_per_host(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    rm = _ranks_with_meta(spark, tables_dir).where(F.col("host").isNotNull())
    best = top_k_per_group(rm, ["host"], k, [F.desc("rank"), F.asc("id")])
    return best.select("host", F.col("position").cast("int"), "id", "rank")


def lang_rank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rm = _ranks_with_meta(spark, tables_dir)
    return rm.groupBy("lang").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("rank_sum"),
        (F.sum("rank") / F.count(F.lit(1))).alias("rank_avg"),
    )


def unmatched_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in exactly one of graph and fetch log: one aggregation over both id sets."""
    graph_ids = G.vertices(adjacency(spark, tables_dir)).select("id", F.lit(1).alias("g"), F.lit(0).alias("m"))
    page_ids = load_table(spark, tables_dir, "page_nodes").select("id", F.lit(0).alias("g"), F.lit(1).alias("m"))
    both = graph_ids.union(page_ids).groupBy("id").agg(F.max("g").alias("g"), F.max("m").alias("m"))
    return both.where(F.col("g") != F.col("m")).select(
        "id", F.when(F.col("g") == 1, F.lit("graph_only")).otherwise(F.lit("meta_only")).alias("side")
    )


def host_link_counts(adjacency_rows: DataFrame, meta: DataFrame) -> DataFrame:
    """``src_host, dst_host, links`` from page links, both hosts known.

    Counts are pre-aggregated before each join (per page pair, then per
    source host and target page), so a page that receives a tenth of all
    links reaches the second join as one row per linking host.
    """
    hosts = meta.where(F.col("host").isNotNull()).select("id", "host")
    pairs = G.to_edges(adjacency_rows).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    by_src_host = (
        pairs.join(hosts.withColumnRenamed("id", "src").withColumnRenamed("host", "src_host"), "src")
        .groupBy("src_host", "dst")
        .agg(F.sum("n").alias("n"))
    )
    return (
        by_src_host.join(hosts.withColumnRenamed("id", "dst").withColumnRenamed("host", "dst_host"), "dst")
        .groupBy("src_host", "dst_host")
        .agg(F.sum("n").cast("bigint").alias("links"))
    )


def host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_link_counts(adjacency(spark, tables_dir), _meta(spark, tables_dir))


def host_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank hosts on the graph of links between different hosts, weighted by link count."""
    adj = adjacency(spark, tables_dir)
    meta = _meta(spark, tables_dir)
    links = host_link_counts(adj, meta).where(F.col("src_host") != F.col("dst_host"))
    head_hosts = (
        adj.select("id").join(meta.where(F.col("host").isNotNull()).select("id", "host"), "id")
        .select(F.col("host").alias("id"))
        .distinct()
    )
    edges = links.select(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), "links")
    graph = R.graph_from_edges(head_hosts, edges, weight="links")
    return R.run_ranking(graph).state.select(F.col("id").alias("host"), "rank")


def broken_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pages whose newest fetch failed (status 400 or more), with links and rank."""
    adj = adjacency(spark, tables_dir)
    ranks = R.rank_until_converged(adj).ranks()
    failed = _meta(spark, tables_dir).where(F.col("http_status") >= 400).select("id", "http_status")
    inbound = G.to_edges(adj).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    return failed.join(inbound, "id").join(ranks, "id").select("id", "http_status", "in_links", "rank")
