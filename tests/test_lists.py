"""Recommendation lists survive a CSV round trip, with or without an index column."""

import tempfile

from sparkrec.sources.lists import ITEMS_PER_USER, read_lists, write_lists


def test_csv_round_trip(spark):
    rows = [(1, 1, 10, 9.5), (1, 2, 11, 9.0), (2, 1, 10, 7.25)]
    df = spark.createDataFrame(rows, ITEMS_PER_USER)
    path = tempfile.mkdtemp(prefix="sparkrec-lists-") + "/items"
    write_lists(df, path)
    back = read_lists(spark, path, ITEMS_PER_USER)
    assert back.schema == ITEMS_PER_USER
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_leading_index_column_is_dropped(spark):
    path = tempfile.mkdtemp(prefix="sparkrec-lists-") + "/indexed.csv"
    with open(path, "w") as f:
        f.write(",user_id,rank,anime_id,score\n0,5,1,20,8.0\n1,5,2,21,7.5\n")
    back = read_lists(spark, path, ITEMS_PER_USER)
    assert back.columns == ["user_id", "rank", "anime_id", "score"]
    assert sorted(map(tuple, back.collect())) == [(5, 1, 20, 8.0), (5, 2, 21, 7.5)]
