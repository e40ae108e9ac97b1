"""Neighbours of the mean-filled core matrix against dense NumPy results."""

import numpy as np
import pandas as pd
import pytest
from sparkrec.operators.ratings import impute_ratings


def _cells(spark, rows):
    return spark.createDataFrame(rows, "anime_id bigint, user_id bigint, rating double")


def _random_cells(seed=1, items=30, users=40, density=0.3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(items):
        for u in range(users):
            if rng.random() < density:
                rows.append((i + 100, u + 1, float(rng.integers(1, 11))))
    return rows


def _dense(rows, method="item_avg"):
    df = pd.DataFrame(rows, columns=["anime_id", "user_id", "rating"])
    piv = df.pivot_table(index="anime_id", columns="user_id", values="rating")
    if method == "item_avg":
        means = piv.mean(axis=1)
        filled = piv.apply(lambda r: r.fillna(means[r.name]), axis=1)
    elif method == "user_avg":
        filled = piv.fillna(piv.mean(axis=0))
    else:
        filled = piv.fillna(0.0)
    return filled.index.values, filled.values


def test_impute_fills_full_product(spark):
    cells = _cells(spark, [(1, 1, 8.0), (1, 2, 4.0), (2, 2, 6.0), (2, 3, 10.0)])
    got = {(r["anime_id"], r["user_id"]): (r["value"], r["filled"]) for r in impute_ratings(cells).collect()}
    assert len(got) == 6
    assert got[(1, 3)] == (6.0, True) and got[(2, 1)] == (8.0, True) and got[(1, 1)] == (8.0, False)
    zero = {(r["anime_id"], r["user_id"]): r["value"] for r in impute_ratings(cells, "zero").collect()}
    assert zero[(1, 3)] == 0.0
