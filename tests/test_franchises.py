"""Franchises from related-titles text, and similar titles outside them."""

from sparkrec.operators import franchises as fr


def test_only_links_to_titles_count(spark):
    meta = spark.createDataFrame([
        (1, "{'Sequel': [{'id': 2, 'type': 'anime', 'title': \"It's X\"}, {'id': 3, 'type': 'anime', 'title': 'Y'}], 'Adaptation': [{'id': 9, 'type': 'manga', 'title': 'X'}]}"),
        (4, "{}"), (5, None), (6, "{'Other': [{'id': 6, 'type': 'anime', 'title': 'Z'}]}")], "anime_id bigint, related string")
    assert sorted(map(tuple, fr.related_titles(meta).collect())) == [(1, 2), (1, 3)]


def test_long_chains_are_one_franchise(spark):
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(10, 60)]
    links = spark.createDataFrame(chain + [(100, 99), (101, 99)], "a bigint, b bigint")
    got = {r["anime_id"]: r["franchise"] for r in fr.franchises(links).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 99 for i in (99, 100, 101)}
    assert fr.franchises(links.where("a < 0")).isEmpty()
