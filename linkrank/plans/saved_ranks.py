"""Jobs over saved ranking output: rank text files (``rank_lines``) and the
per-step state an interrupted run left behind (``rank_checkpoints``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rank as R
from ..operators.merge import KeyedTable
from ..operators.topk import top_k
from ..session import scratch_path, store
from ..sources.ranks import classify_rank_lines, parse_rank_lines, write_ranks, write_top_ranks
from ..sources.ranks import read_ranks as read_rank_text
from ..sources.tables import load_table
from .graph_reports import adjacency
from .ranking import rank_order
from .sql import ADJ_CTE, rank_iteration_sql

OLD_RUN = "2026-11"
NEW_RUN = "2026-12"

# Tokens and validity of a rank line in DuckDB: two tokens, the second a decimal number.
RANK_LINES_CTE = r"""
rl AS (
  SELECT file, "offset", regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS t,
         regexp_extract(file, 'ranks/([^/]*)/', 1) AS run
  FROM rank_lines),
good AS (
  SELECT file, "offset", run, t[1] AS id, t[2]::DOUBLE AS rank FROM rl
  WHERE len(t) = 2
    AND regexp_full_match(t[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
per_run AS (SELECT run, id, max(rank) AS rank FROM good GROUP BY run, id),
both_runs AS (
  SELECT id, max(rank) FILTER (WHERE run = '2026-11') AS rank_old,
         max(rank) FILTER (WHERE run = '2026-12') AS rank_new
  FROM per_run GROUP BY id)
"""
READ_RANKS_SQL = f"WITH {RANK_LINES_CTE} SELECT file, \"offset\", id, rank FROM good"
RANK_LINE_QUARANTINE_SQL = f"""WITH {RANK_LINES_CTE}
SELECT file, "offset",
       CASE WHEN len(t) = 0 THEN 'blank' WHEN len(t) = 1 THEN 'missing_rank'
            WHEN len(t) >= 3 THEN 'extra_field' ELSE 'bad_number' END AS reason
FROM rl
WHERE NOT (len(t) = 2
           AND regexp_full_match(t[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))"""
TOP_TEN_PAGES_SQL = f"""WITH {RANK_LINES_CTE}
SELECT id, max(rank) AS rank FROM good GROUP BY id ORDER BY rank DESC, id LIMIT 10"""
MERGE_RANK_RUNS_SQL = f"""WITH {RANK_LINES_CTE}
SELECT id, coalesce(rank_new, rank_old) AS rank,
       CASE WHEN rank_new IS NOT NULL THEN '2026-12' ELSE '2026-11' END AS run
FROM both_runs"""
RANK_RUN_CHANGES_SQL = f"""WITH {RANK_LINES_CTE}
SELECT id, rank_old, rank_new, rank_new - rank_old AS change FROM both_runs"""
TOP_MOVERS_SQL = f"""WITH {RANK_LINES_CTE}
SELECT (row_number() OVER (ORDER BY abs(rank_new - rank_old) DESC, id))::INTEGER AS position,
       id, rank_new - rank_old AS change
FROM both_runs WHERE rank_old IS NOT NULL AND rank_new IS NOT NULL
ORDER BY abs(rank_new - rank_old) DESC, id LIMIT 20"""

CHECKPOINT_CTE = """
ck AS (SELECT DISTINCT id, step, rank, prev_rank FROM rank_checkpoints),
newest AS (
  SELECT id, step, rank, prev_rank,
         row_number() OVER (PARTITION BY id ORDER BY step DESC) AS n
  FROM ck WHERE rank IS NOT NULL)
"""
LOAD_STATE_SQL = f"WITH {CHECKPOINT_CTE} SELECT id, step, rank, prev_rank FROM newest WHERE n = 1"
FINAL_RANKS_SQL = f"WITH {CHECKPOINT_CTE} SELECT id, rank FROM newest WHERE n = 1"
CHECKPOINT_CHANGES_SQL = f"""WITH {CHECKPOINT_CTE},
w AS (SELECT id, max(rank) FILTER (WHERE step = 6) AS rank_6, max(rank) FILTER (WHERE step = 7) AS rank_7
      FROM ck WHERE rank IS NOT NULL GROUP BY id)
SELECT id, rank_6, rank_7, rank_7 - rank_6 AS change, abs(rank_7 - rank_6) > 0.001 AS moved
FROM w WHERE rank_6 IS NOT NULL AND rank_7 IS NOT NULL"""


def _resume_sql() -> str:
    """Ranking from saved ranks: the seed takes the newest saved rank where there is one."""
    base = rank_iteration_sql(cte=ADJ_CTE + "," + CHECKPOINT_CTE)
    seeded = base.replace(
        "  GROUP BY id),\nlinks AS",
        "  GROUP BY id),\nseed2 AS (SELECT s.id, coalesce(n.rank, s.rank) AS rank FROM seed s "
        "LEFT JOIN newest n ON n.id = s.id AND n.n = 1),\nlinks AS",
    ).replace("SELECT 0, id, rank, 0.0::DOUBLE FROM seed\n", "SELECT 0, id, rank, 0.0::DOUBLE FROM seed2\n")
    return seeded + "SELECT id, rank FROM it WHERE k = (SELECT max(k) FROM it)"


RESUME_RANKING_SQL = _resume_sql()


def run_of(file_col: str = "file") -> F.Column:
    """The run folder of a rank file: the path part after ``ranks/``."""
    return F.regexp_extract(F.col(file_col), r"ranks/([^/]*)/", 1)


def _rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "rank_lines")


def read_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rank_lines(_rank_lines(spark, tables_dir))


def rank_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = classify_rank_lines(_rank_lines(spark, tables_dir))
    return store(c.where(F.col("reason").isNotNull()).select("file", "offset", "reason"), "quarantined-rank-lines")


def best_saved_ranks(ranks: DataFrame) -> DataFrame:
    """``id, rank``: the highest valid rank of each node."""
    return ranks.groupBy("id").agg(F.max("rank").alias("rank"))


def top_ten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = best_saved_ranks(read_ranks(spark, tables_dir))
    top = top_k(best, 10, rank_order(), position=None)
    path = scratch_path(spark, "top10Nodes")
    write_top_ranks(top, path)
    return read_rank_text(spark, path).select("id", "rank")


def runs_side_by_side(ranks: DataFrame, old: str = OLD_RUN, new: str = NEW_RUN) -> DataFrame:
    """``id, rank_old, rank_new``: each node's highest valid rank in both runs.

    One aggregation keyed by id; a node valid in neither run is absent.
    """
    r = ranks.withColumn("run", run_of())
    return (
        r.where(F.col("run").isin(old, new))
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("run") == old, F.col("rank"))).alias("rank_old"),
            F.max(F.when(F.col("run") == new, F.col("rank"))).alias("rank_new"),
        )
    )


def merge_rank_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newer run wins: its rank where the node is valid there, else the older one."""
    ranks = read_ranks(spark, tables_dir).withColumn("run", run_of())
    table = KeyedTable(spark, scratch_path(spark, "rank-table"), keys=["id"], order=["run"])
    for run in (OLD_RUN, NEW_RUN):
        best = best_saved_ranks(ranks.where(F.col("run") == run))
        table.merge(best.select("id", "rank", F.lit(run).alias("run"), F.lit(False).alias("deleted")))
    return table.read()


def rank_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = runs_side_by_side(read_ranks(spark, tables_dir))
    return s.select("id", "rank_old", "rank_new", (F.col("rank_new") - F.col("rank_old")).alias("change"))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = rank_run_changes(spark, tables_dir).where(F.col("change").isNotNull())
    best = top_k(s, 20, [F.desc(F.abs(F.col("change"))), F.asc("id")])
    return best.select(F.col("position").cast("int"), "id", "change")


def newest_saved_state(checkpoints: DataFrame) -> DataFrame:
    """``id, step, rank, prev_rank`` from the highest step with a rank, per id.

    ``max_by`` aggregates partially on the map side; exact copies pick the
    same values.
    """
    newest = F.max_by(F.struct("step", "rank", "prev_rank"), F.col("step"))
    return (
        checkpoints.where(F.col("rank").isNotNull())
        .groupBy("id")
        .agg(newest.alias("s"))
        .select("id", "s.step", "s.rank", "s.prev_rank")
    )


def _checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "rank_checkpoints")


def load_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_saved_state(_checkpoints(spark, tables_dir))


def final_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the saved state to ``id, rank`` and write it, in id order per file."""
    path = scratch_path(spark, "output")
    write_ranks(newest_saved_state(_checkpoints(spark, tables_dir)), path, sort_by_id=True)
    return read_rank_text(spark, path).select("id", "rank")


def checkpoint_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck = _checkpoints(spark, tables_dir).where(F.col("rank").isNotNull())
    w = ck.groupBy("id").agg(
        F.max(F.when(F.col("step") == 6, F.col("rank"))).alias("rank_6"),
        F.max(F.when(F.col("step") == 7, F.col("rank"))).alias("rank_7"),
    ).where(F.col("rank_6").isNotNull() & F.col("rank_7").isNotNull())
    change = F.col("rank_7") - F.col("rank_6")
    return w.select("id", "rank_6", "rank_7", change.alias("change"), (F.abs(change) > 0.001).alias("moved"))


def resume_run(spark: SparkSession, tables_dir: str) -> R.RankRun:
    """Continue the interrupted run from its newest saved ranks."""
    saved = newest_saved_state(_checkpoints(spark, tables_dir)).select("id", "rank")
    return R.rank_until_converged(adjacency(spark, tables_dir), initial=saved)


def resume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_run(spark, tables_dir).ranks()
