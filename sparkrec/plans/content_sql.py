"""Equivalent SQL (DuckDB dialect) for the content-feature and similarity jobs,
and for the core neighbour job, over views named after the raw tables."""

from sparkrec.plans.catalog_sql import CATALOG_SQL
from sparkrec.sources.tables import SCHEMAS

# Bodies that read a view named catalog.
INDICATORS_BODY = """
SELECT anime_id, 'type=' || type AS feature, 1.0::DOUBLE AS value FROM catalog WHERE type IS NOT NULL
UNION ALL SELECT anime_id, 'source=' || source, 1.0::DOUBLE FROM catalog WHERE source IS NOT NULL
UNION ALL SELECT anime_id, 'rating_type=' || rating_type, 1.0::DOUBLE FROM catalog WHERE rating_type IS NOT NULL
"""

TOKENS = "regexp_extract_all(lower(genre), '[\\p{L}\\p{Nd}_]{2,}')"

CONTENT_BODY = f"""
SELECT anime_id, 'type=' || type AS feature, 1.0::DOUBLE AS value FROM catalog
  WHERE weighted_rating IS NOT NULL AND type IS NOT NULL
UNION ALL SELECT anime_id, 'source=' || source, 1.0::DOUBLE FROM catalog
  WHERE weighted_rating IS NOT NULL AND source IS NOT NULL
UNION ALL SELECT anime_id, 'rating_type=' || rating_type, 1.0::DOUBLE FROM catalog
  WHERE weighted_rating IS NOT NULL AND rating_type IS NOT NULL
UNION ALL SELECT anime_id, 'genre:' || token, CAST(count(*) AS DOUBLE) FROM (
  SELECT anime_id, unnest({TOKENS}) AS token FROM catalog WHERE weighted_rating IS NOT NULL)
  GROUP BY anime_id, token
UNION ALL SELECT anime_id, 'weighted_rating', weighted_rating FROM catalog WHERE weighted_rating IS NOT NULL
"""

CATEGORY_INDICATORS_SQL = f"WITH catalog AS ({CATALOG_SQL})\n{INDICATORS_BODY}"

GENRE_TOKEN_COUNTS_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
t AS (SELECT anime_id, unnest({TOKENS}) AS token FROM catalog)
SELECT anime_id, token, count(*) AS count FROM t GROUP BY anime_id, token
"""

CONTENT_FEATURES_SQL = f"WITH catalog AS ({CATALOG_SQL})\n{CONTENT_BODY}"

TOP_LABELS_INNER = """
WITH pieces AS (
  SELECT DISTINCT anime_id, weighted_rating, 'studio' AS dimension,
    regexp_replace(unnest(string_split(studio, ',')), '^ ', '') AS label FROM catalog
  UNION
  SELECT DISTINCT anime_id, weighted_rating, 'producer',
    regexp_replace(unnest(string_split(producer, ',')), '^ ', '') FROM catalog),
g AS (SELECT dimension, label, avg(weighted_rating) AS mwr FROM pieces GROUP BY dimension, label),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY round(mwr, 9) DESC, label) AS rank
      FROM g WHERE mwr IS NOT NULL)
SELECT dimension, label FROM r WHERE rank <= 20
"""


def _flags(catalog_rows: str) -> str:
    return f"""
SELECT DISTINCT c.anime_id, l.dimension || '=' || l.label AS feature, 1.0::DOUBLE AS value
FROM ({catalog_rows}) c JOIN ({TOP_LABELS_INNER}) l
  ON (l.dimension = 'studio' AND contains(c.studio, l.label))
  OR (l.dimension = 'producer' AND contains(c.producer, l.label))
"""


TOP_LABEL_FLAGS_SQL = f"WITH catalog AS ({CATALOG_SQL})\n" + _flags("SELECT * FROM catalog")


def _top_similar(features: str, extra_cols: str = "", metric: str = "cosine") -> str:
    """Top ten candidates per seed over long features ``(anime_id, feature, value)``."""
    if metric == "cosine":
        score = "CASE WHEN s.n = 0 OR t.n = 0 THEN 0.0 ELSE coalesce(d.d, 0.0) / (s.n * t.n) END"
        eligible = "TRUE"
    else:
        score = ("(coalesce(d.d, 0.0) - dims.k * s.m * t.m) / "
                 "sqrt((s.ss - dims.k * s.m * s.m) * (t.ss - dims.k * t.m * t.m))")
        eligible = "s.ss - dims.k * s.m * s.m > 0 AND t.ss - dims.k * t.m * t.m > 0"
    return f"""
WITH catalog AS ({CATALOG_SQL}),
f AS ({features}),
dims AS (SELECT CAST(count(DISTINCT feature) AS DOUBLE) AS k FROM f),
v AS (SELECT f.anime_id, sqrt(sum(value * value)) AS n, sum(value * value) AS ss,
        sum(value) / (SELECT k FROM dims) AS m FROM f GROUP BY f.anime_id),
titles AS (SELECT v.*, c.type,
  CASE WHEN c.type = 'Movie' THEN 0 WHEN c.type IN ('TV', 'OVA', 'ONA') THEN 1 ELSE 2 END AS fam
  FROM v JOIN catalog c USING (anime_id)),
d AS (SELECT a.anime_id AS s, b.anime_id AS c, sum(a.value * b.value) AS d
      FROM f a JOIN f b USING (feature) GROUP BY a.anime_id, b.anime_id),
pairs AS (
  SELECT s.anime_id AS seed_id, t.anime_id, {score} AS similarity
  FROM titles s JOIN titles t ON s.anime_id <> t.anime_id AND (s.fam = 2 OR s.fam = t.fam)
  CROSS JOIN dims
  LEFT JOIN d ON d.s = s.anime_id AND d.c = t.anime_id
  WHERE {eligible}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 9) DESC, anime_id) AS rank
           FROM pairs)
SELECT r.seed_id, CAST(r.rank AS INTEGER) AS rank, r.anime_id{extra_cols}, r.similarity
FROM ranked r LEFT JOIN catalog c ON c.anime_id = r.anime_id WHERE r.rank <= 10
"""


SIMILAR_TITLES_BASIC_SQL = _top_similar(INDICATORS_BODY)
SIMILAR_TITLES_GENRE_SQL = _top_similar(CONTENT_BODY, ", c.name, c.type")
SIMILAR_TITLES_ADVANCED_SQL = _top_similar(
    CONTENT_BODY + " UNION ALL " + _flags("SELECT * FROM catalog WHERE weighted_rating IS NOT NULL"))
SIMILAR_TITLES_CORRELATION_SQL = _top_similar(INDICATORS_BODY, metric="pearson")

NEAREST_ITEMS_KNN_SQL = """
WITH r AS (SELECT * FROM anime_ratings WHERE rating BETWEEN 1 AND 10),
u AS (SELECT user_id FROM r GROUP BY user_id HAVING count(*) > 300),
i AS (SELECT anime_id FROM r GROUP BY anime_id HAVING count(*) > 2500),
cells AS (SELECT anime_id, user_id, avg(rating) AS rating FROM r
          WHERE user_id IN (SELECT user_id FROM u) AND anime_id IN (SELECT anime_id FROM i)
          GROUP BY anime_id, user_id),
users AS (SELECT DISTINCT user_id FROM cells),
titles AS (SELECT anime_id, avg(rating) AS m FROM cells GROUP BY anime_id),
filled AS (SELECT t.anime_id, us.user_id, coalesce(c.rating, t.m) AS x
           FROM titles t CROSS JOIN users us LEFT JOIN cells c ON c.anime_id = t.anime_id AND c.user_id = us.user_id),
norms AS (SELECT anime_id, sqrt(sum(x * x)) AS n FROM filled GROUP BY anime_id),
dots AS (SELECT a.anime_id AS a, b.anime_id AS b, sum(a.x * b.x) AS d
         FROM filled a JOIN filled b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id GROUP BY 1, 2),
dist AS (SELECT dots.a AS anime_id, dots.b AS neighbour_id, 1 - dots.d / (na.n * nb.n) AS distance
         FROM dots JOIN norms na ON na.anime_id = dots.a JOIN norms nb ON nb.anime_id = dots.b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY round(distance, 9), neighbour_id) AS rank
           FROM dist)
SELECT anime_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM ranked WHERE rank <= 10
"""

RAW_TABLES = ("anime", "anime_meta", "anime_ratings", "user_meta")

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) AS share FROM {t}"
    for t in RAW_TABLES for c in SCHEMAS[t].fieldNames())

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT \"{c}\") AS distinct_values, "
    f"count(*) AS rows FROM {t}"
    for t in RAW_TABLES for c in SCHEMAS[t].fieldNames())

APPROX_FREQUENT_TITLES_SQL = """
WITH r AS (SELECT * FROM anime_ratings WHERE rating BETWEEN 1 AND 10),
c AS (SELECT anime_id, count(*) AS rows_estimate FROM r GROUP BY anime_id)
SELECT anime_id, rows_estimate FROM c WHERE rows_estimate > 0.01 * (SELECT count(*) FROM r)
"""
