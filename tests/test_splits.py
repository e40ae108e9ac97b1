"""Laws of the splits: complete, disjoint, stable under repartitioning, and
exact per-user test counts even for a very large user."""

from pyspark.sql import functions as F

from sparkrec.operators import splits as sp
from sparkrec.operators.ratings import top_n_per_group


def _rows(spark, users=300, items=80):
    return spark.range(users * items).select(
        (F.col("id") % users).alias("user_id"), (F.col("id") / users).cast("long").alias("anime_id"),
        ((F.col("id") % 10) + 1).cast("int").alias("rating"))


def test_random_split_laws(spark):
    rows = _rows(spark).unionByName(_rows(spark, 5, 5))  # repeated pairs
    a = sp.random_split(rows)
    b = sp.random_split(rows.repartition(7))
    assert a.count() == rows.count()
    share = a.where(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) < 0.01
    assert a.groupBy("user_id", "anime_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_are_balanced_and_stable(spark):
    rows = _rows(spark)
    f = sp.assign_folds(rows, 3)
    counts = {r["fold"]: r["count"] for r in f.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    assert all(abs(c / rows.count() - 1 / 3) < 0.01 for c in counts.values())
    assert sorted(f.collect()) == sorted(sp.assign_folds(rows.repartition(5), 3).collect())


def test_stratified_holdout_takes_exact_counts(spark):
    # One hot user with many cells, several users above the bound, some below.
    hot = spark.range(5000).select(F.lit(7).cast("long").alias("user_id"), F.col("id").alias("anime_id"),
                                   F.lit(5.0).alias("rating"))
    others = spark.range(60 * 40).select((F.col("id") % 40 + 100).alias("user_id"),
                                         (F.col("id") / 40).cast("long").alias("anime_id"),
                                         F.lit(3.0).alias("rating"))
    small = spark.range(50).select(F.lit(900).cast("long").alias("user_id"), F.col("id").alias("anime_id"),
                                   F.lit(4.0).alias("rating"))
    cells = hot.unionByName(others).unionByName(small)
    split = sp.stratified_holdout(cells)
    assert split.count() == cells.count()
    tests = {r["user_id"]: r["count"] for r in split.where("split = 'test'").groupBy("user_id").count().collect()}
    assert tests[7] == 1000
    assert all(tests[u] == 12 for u in range(100, 140))
    assert 900 not in tests
    again = sp.stratified_holdout(cells.repartition(3))
    assert sorted(split.collect()) == sorted(again.collect())


def test_first_k_matches_a_sort(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"),
                                  F.col("id").alias("t"))
    take = F.col("__n") / 10 + 1
    got = {(r["g"], r["t"]) for r in sp.first_k_per_group(df, "g", "h", "t", take).where("chosen").collect()}
    pdf = df.toPandas().sort_values(["g", "h", "t"])
    exp = set()
    for g, part in pdf.groupby("g"):
        exp |= {(g, t) for t in part["t"].head(len(part) // 10 + 1)}
    assert got == exp


def test_sample_rows_is_exact_size_and_seeded(spark):
    rows = _rows(spark).dropDuplicates(["user_id", "anime_id"])
    a = sp.sample_rows(rows, 1000)
    assert a.count() == 1000
    assert sorted(a.collect()) == sorted(sp.sample_rows(rows.repartition(4), 1000).collect())
    assert sp.sample_rows(rows, 10 ** 9).count() == rows.count()


def test_top_n_per_group_plan_limits_before_shuffle(spark):
    df = _rows(spark)
    ranked = top_n_per_group(df, "user_id", [F.col("rating").desc(), F.col("anime_id")], 5)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert ranked.groupBy("user_id").count().where("count <> 5").count() == 0


def test_sample_rows_computes_its_input_once(spark):
    sampled = sp.sample_rows(_rows(spark), 10)
    assert "Range (" not in sampled._jdf.queryExecution().executedPlan().toString()
