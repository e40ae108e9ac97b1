"""Ratings operators on small built rows with nulls, repeats and a hot user."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import functions as F

from sparkrec import storage
from sparkrec.operators import approx as ap
from sparkrec.operators import ratings as rt
from sparkrec.operators.splits import stratified_holdout
from sparkrec.sources.ingest import classify_ratings, classify_titles

SCHEMA = "user_id bigint, anime_id bigint, rating int"


def test_iterative_core_matches_a_loop(spark):
    rows = [(u, t, 5) for u in range(1, 30) for t in range(1, 30) if (u * t) % 7 < 4 + (u % 3)]
    rows += [(1, 1, 5)] * 3 + [(2, 2, None), (3, 3, -1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rt.iterative_core(df, min_user=15, min_item=15)
    pdf = pd.DataFrame([r for r in rows if r[2] is not None and 1 <= r[2] <= 10], columns=["u", "t", "r"])
    passes = 0
    while True:
        ok_u = pdf.groupby("u").size().loc[lambda s: s > 15].index
        ok_t = pdf.groupby("t").size().loc[lambda s: s > 15].index
        nxt = pdf[pdf.u.isin(ok_u) & pdf.t.isin(ok_t)]
        if len(nxt) == len(pdf):
            break
        pdf, passes = nxt, passes + 1
    assert got.count() == len(pdf)
    assert {r["passes"] for r in got.select("passes").distinct().collect()} <= {passes}


def test_active_core_counts_before_filtering(spark):
    rows = [(1, t, 5) for t in range(1, 5)] + [(2, 1, 5), (2, 2, 5), (3, 1, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rt.active_core(df, min_user=1, min_item=1).collect()
    assert {(r["user_id"], r["anime_id"]) for r in got} == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_duplicates_and_cells(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 1, 7), (1, 2, -1), (1, 3, None), (2, 1, 4)], SCHEMA)
    dup = rt.duplicate_ratings(df).collect()
    assert [(r["rows"], r["distinct_ratings"], r["min_rating"], r["max_rating"]) for r in dup] == [(3, 2, 5, 7)]
    cells = {(r["anime_id"], r["user_id"]): (round(r["rating"], 6), r["rows"]) for r in rt.mean_rating_cells(df).collect()}
    assert cells == {(1, 1): (5.666667, 3), (1, 2): (4.0, 1)}


def test_approx_aggregates_within_bounds(spark, sf001):
    from sparkrec.sources.tables import read_ratings
    r = read_ratings(spark, sf001)
    exact = rt.ratings_per_item(r).where("rated_rows > 0").select("anime_id", "raters", "rated_rows")
    est = ap.approx_distinct_raters(r).join(exact, "anime_id").toPandas()
    err = (est.raters_estimate - est.raters).abs() / est.raters
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15
    q = ap.approx_rating_quantiles(r).toPandas().set_index("anime_id")
    pdf = r.where(F.col("rating").between(1, 10)).toPandas()
    for t, part in pdf.groupby("anime_id"):
        vals = sorted(part.rating)
        n = len(vals)
        for col, p in (("median", 0.5), ("p90", 0.9)):
            v = q.loc[t, col]
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
    freq = ap.frequent_titles(r, 0.01).toPandas()
    n = len(pdf)
    counts = pdf.groupby("anime_id").size()
    assert set(freq.anime_id) == set(counts[counts > 0.01 * n].index)


def test_ingest_rules(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (None, 1, 5), (1, None, 5), (1, 1, None),
                                (1, 1, 11), (1, 1, 0), (1, 1, -1)], SCHEMA)
    got = [(r["outcome"], r["reason"]) for r in classify_ratings(df).collect()]
    assert got.count(("written", None)) == 2
    assert got.count(("dropped", None)) == 1
    assert sorted(r for o, r in got if o == "quarantined") == [
        "null anime_id", "null rating", "null user_id", "rating out of range", "rating out of range"]
    titles = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "anime_id bigint, name string")
    t = {(r["anime_id"], r["outcome"]) for r in classify_titles(titles).collect()}
    assert t == {(1, "written"), (2, "quarantined"), (None, "quarantined")}


def test_ingest_counts_balance(spark, odd):
    from sparkrec.sources.ingest import ingest_raw_tables
    rows = {r["table_name"]: r for r in ingest_raw_tables(spark, odd).collect()}
    for r in rows.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_dropped"] + r["rows_quarantined"]
    import pyarrow.parquet as pq
    meta = pq.read_table(f"{odd}/user_meta.parquet").to_pandas()
    assert rows["user_meta"]["rows_written"] == len(meta[meta.user_id.notna()].drop_duplicates())
    ratings = pq.read_table(f"{odd}/anime_ratings.parquet").to_pandas()
    assert rows["anime_ratings"]["rows_dropped"] == int((ratings.rating == -1).sum())


def _stored(spark) -> int:
    """Bytes in the checkpoint folder."""
    return sum(p.stat().st_size for p in Path(urlparse(storage.checkpoint_dir(spark)).path).rglob("*") if p.is_file())


def test_checkpoints_are_compact(spark):
    rows = spark.range(200_000).select((F.col("id") % 500).alias("user_id"), (F.col("id") % 90).alias("anime_id"))
    before = _stored(spark)
    assert storage.checkpoint(rows).count() == 200_000
    assert _stored(spark) - before < 8 * 200_000


def test_iterative_core_stores_only_what_a_pass_leaves(spark):
    few = spark.range(200_000).select(F.col("id").alias("user_id"), F.xxhash64("id").alias("anime_id"), F.lit(5).alias("rating"))
    core = spark.range(400).select((-1 - F.col("id") % 20).alias("user_id"), (F.col("id") / 20).cast("bigint").alias("anime_id"), F.lit(5).alias("rating"))
    before = _stored(spark)
    got = rt.iterative_core(few.unionByName(core), min_user=15, min_item=15)
    assert (got.count(), got.first()["passes"]) == (400, 1)
    assert _stored(spark) - before < 200_000


def test_checkpoints_keep_their_real_size_over_many_joins(spark):
    rows = storage.checkpoint(spark.range(100))
    for _ in range(5):
        rows = storage.checkpoint(rows.join(rows.select("id"), "id"))
    assert len(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 7


def test_rows_of_one_key_are_joined_in_pieces(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").alias("anime_id"), F.lit(5).alias("rating"))
    keys = spark.createDataFrame([(1,)], "user_id bigint")
    before = {key: spark.conf.get(key) for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        kept = rt.active_core(rows.unionByName(rows), min_user=1, min_item=1)
        joined = rt.join_in_pieces(rows, keys, "user_id", "left_semi").groupBy(F.spark_partition_id()).count().collect()
        assert kept.count() == 40_000 and rt.without_keys(rows, keys, "user_id").isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in joined) == 20_000 and max(r["count"] for r in joined) < 10_000


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning(")


def test_steps_per_user_share_one_shuffle(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 8), (1, 2, -1), (2, 1, 4)], SCHEMA)
    cells = rt.cells_by_user(df)
    assert sorted(map(tuple, cells.collect())) == [(1, 1, 6.5), (2, 1, 4.0)]
    assert shuffles(stratified_holdout(cells)) == 1
    assert shuffles(rt.rater_influence(df)) == 2  # one by user, one for the sums of the titles
