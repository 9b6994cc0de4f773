"""Every query with reference SQL, compared with DuckDB on the smallest tables."""

import pytest

from support import data_root, duck, rows_of_spark, rows_of_sql
from linkrank.plans import graph_reports as GR
from linkrank.plans import ranking as RK
from linkrank.plans import sql as S


@pytest.fixture(scope="module")
def tables():
    folder = str(data_root() / "sf0.001")
    return folder, duck(folder)


def test_fixed_point_within_bound(spark, tables):
    folder, con = tables
    exact = dict(rows_of_sql(con, S.rank_iteration_sql(max_iter=400, early_stop=False) + "SELECT id, rank FROM it WHERE k = 400"))
    got = dict(rows_of_spark(RK.rank_fixed_point(spark, folder)))
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - v) / v for k, v in exact.items()) <= 1e-3


def test_approximate_counts_within_bounds(spark, tables):
    folder, con = tables
    est = GR.approx_node_count(spark, folder).first()
    ranked = rows_of_sql(con, f"SELECT count(*) FROM ({S.VERTICES_SQL})")[0][0]
    heads = rows_of_sql(con, f"SELECT count(*) FROM ({S.OUT_DEGREES_SQL})")[0][0]
    assert abs(est["ranked_nodes"] - ranked) <= 0.02 * ranked
    assert abs(est["heads"] - heads) <= 0.02 * heads
    degrees = sorted(r[1] for r in rows_of_sql(con, S.OUT_DEGREES_SQL))
    n = len(degrees)
    for row in GR.approx_degree_quantiles(spark, folder).collect():
        v, p = row["out_degree"], row["p"]
        assert sum(d < v for d in degrees) <= (p + 0.01) * n
        assert sum(d <= v for d in degrees) >= (p - 0.01) * n
