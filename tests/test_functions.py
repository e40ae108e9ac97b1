"""Column functions and the weighted rating on small exact cases."""

import pytest
from pyspark.sql import functions as F

from sparkrec.functions.text import rebase_url, recode_categories, split_labels, title_case, tokenize
from sparkrec.operators.catalog import search_titles, weighted_rating


def test_title_case_restarts_after_every_non_letter(spark):
    df = spark.createDataFrame([("steins;gate",), ("2nd season",), ("it's R2",), (None,), ("",),
                                ("ÉCOLE de paris",), ("a☆b°c",)], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == ["Steins;Gate", "2Nd Season", "It'S R2", None, "", "École De Paris", "A☆B°C"]


def test_recode_audience_rating(spark):
    df = spark.createDataFrame([("G - All Ages",), ("None",), ("Unlisted",), (None,),
                                ("Rx - Hentai",), ("PG-13 - Teens 13 or older",)], "r string")
    got = [r[0] for r in df.select(recode_categories("r")).collect()]
    assert got == ["G", "Unknown", "Unknown", "Unknown", "RX", "PG-13"]


def test_rebase_url(spark):
    df = spark.createDataFrame([
        ("https://media.example.net/images/anime/1/2.jpg",),
        ("https://media.example.net/images/a/images/b.jpg",),
        ("https://media.example.net/pics/1.jpg",),
        (None,),
    ], "u string")
    got = [r[0] for r in df.select(rebase_url("u")).collect()]
    assert got == ["https://cdn.example.net/images/anime/1/2.jpg",
                   "https://cdn.example.net/images/a", "NA", "NA"]


def test_split_labels_and_tokens(spark):
    df = spark.createDataFrame([("Sci-Fi, Slice of Life, A",), ("X Co., Ltd. ,  B ,",)], "g string")
    rows = df.select(split_labels("g").alias("lead"), split_labels("g", trim="both").alias("both"),
                     tokenize("g").alias("tok")).collect()
    assert rows[0]["lead"] == ["Sci-Fi", "Slice of Life", "A"]
    assert rows[0]["tok"] == ["sci", "fi", "slice", "of", "life"]
    assert rows[1]["lead"] == ["X Co.", "Ltd. ", " B ", ""]
    assert rows[1]["both"] == ["X Co.", "Ltd.", "B"]


def test_weighted_rating_exact_case(spark):
    df = spark.createDataFrame([(10, 9.0), (20, 8.0), (30, None), (40, 6.0), (100, 7.0)],
                               "v bigint, r double")
    got = [r["w"] for r in weighted_rating(df, "v", "r", out="w").orderBy("v").collect()]
    assert got[2] is None
    assert [round(x, 6) for x in got if x is not None] == [7.741935, 7.638889, 6.847826, 7.171053]


def test_search_bad_media_type_is_an_error(spark):
    df = spark.createDataFrame([(1, "Season One", None, "TV", "NA")],
                               "anime_id bigint, name string, title_english string, type string, image_url string")
    with pytest.raises(ValueError):
        search_titles(df, "season", "music")
    assert search_titles(df, "season", "tv").count() == 1
    assert search_titles(df, "season", "movie").count() == 0
    assert search_titles(df, "season", "both").count() == 1


def test_search_literal_mode_and_null_titles(spark):
    df = spark.createDataFrame([(1, "Kara R2.5", None, "TV", "NA"), (2, "Kara R245", "Kara R2.5", "OVA", "NA"),
                                (3, None, None, "TV", "NA")],
                               "anime_id bigint, name string, title_english string, type string, image_url string")
    regex = {r["anime_id"] for r in search_titles(df, "r2.5", "tv").collect()}
    literal = {r["anime_id"] for r in search_titles(df, "r2.5", "tv", literal=True).collect()}
    assert regex == {1, 2} and literal == {1, 2}
    assert {r["anime_id"] for r in search_titles(df, "r2.", "tv", literal=True).collect()} == {1, 2}
    assert {r["anime_id"] for r in search_titles(df, "r24", "tv").collect()} == {2}


def test_rating_weight_scales_one_feature(spark):
    from sparkrec.operators.features import content_features
    cat = spark.createDataFrame([(1, "TV", "Manga", "G", "Action", 8.0)],
                                "anime_id bigint, type string, source string, rating_type string, genre string, "
                                "weighted_rating double")
    got = {r["feature"]: r["value"] for r in content_features(cat, rating_weight=0.5).collect()}
    assert got["weighted_rating"] == 4.0 and got["type=TV"] == 1.0 and got["genre:action"] == 1.0
