"""Titles merged from two sources, and what is reported where they disagree."""

from sparkrec.operators import title_sources as ts


def test_disagreements_hold_both_values(spark):
    anime = spark.createDataFrame([(1, "A", "TV", "12", "x, y"), (2, "B", None, "Unknown", None)], "anime_id bigint, name string, type string, episodes string, genre string")
    meta = spark.createDataFrame([(1, "A", "OVA", 13, "y,x, x"), (1, "A", "OVA", 13, "y,x, x"), (2, "b", "TV", 0, "z"), (3, "C", "TV", 5, None)],
                                 "anime_id bigint, title string, type string, episodes bigint, genre string")
    merged = ts.merge_titles(anime, meta)
    assert sorted(tuple(r) for r in merged.select("anime_id", "found_in", "name", "type", "episodes", "genre").collect()) == [
        (1, "both", "A", "OVA", 12, "y,x, x"), (2, "both", "B", "TV", None, "z"), (3, "anime_meta", "C", "TV", 5, None)]
    assert sorted(map(tuple, ts.disagreements(merged).collect())) == [(1, "episodes", "12", "13"), (1, "type", "TV", "OVA"), (2, "name", "B", "b")]
