"""Sequels named by related-titles text, and those that a user has yet to rate."""

from sparkrec.operators import sequels as sq


def test_only_direct_sequels_count(spark):
    # The titles are made up to hold what could pass for other entries.
    rows = [(1, "{'Other': [{'id': 8, 'type': 'anime', 'title': \"'Sequel': [{'id': 9, 'type': 'anime'\"}], "
                "'Sequel': [{'id': 2, 'type': 'anime', 'title': \"It's ] X\"}, {'id': 3, 'type': 'manga', 'title': 'Y'}, "
                "{'id': 4, 'type': 'anime', 'title': 'a \\' } b'}], 'Prequel': [{'id': 5, 'type': 'anime', 'title': 'Z'}]}"),
            (6, "{}"), (7, None), (8, "{'Prequel': [{'id': 1, 'type': 'anime', 'title': 'X'}]}")]
    meta = spark.createDataFrame(rows + rows[:1], "anime_id bigint, related string")
    assert sorted(map(tuple, sq.sequels(meta).collect())) == [(1, 2), (1, 4)]


def test_best_rated_title_is_named(spark):
    cells = spark.createDataFrame([(1, 10, 7.0), (1, 11, 9.0), (1, 12, 9.0), (2, 10, 5.0), (2, 20, 5.0)], "user_id bigint, anime_id bigint, rating double")
    links = spark.createDataFrame([(10, 20), (11, 20), (12, 20), (10, 99)], "after_id bigint, anime_id bigint")
    titles = spark.createDataFrame([(20, "Next")], "anime_id bigint, name string")
    assert [tuple(r) for r in sq.next_in_series(cells, links, titles).collect()] == [(1, 20, "Next", 11, 9.0)]
