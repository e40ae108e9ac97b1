"""Equivalent SQL (DuckDB dialect) for the ratings and profiling jobs, over
views named after the raw tables."""

from sparkrec.plans.catalog_sql import CATALOG_SQL

RATED = "SELECT * FROM anime_ratings WHERE rating BETWEEN 1 AND 10"

RATINGS_PER_ITEM_SQL = """
SELECT anime_id,
  count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS rated_rows,
  count(*) FILTER (WHERE rating = -1) AS unrated_rows,
  count(DISTINCT CASE WHEN rating BETWEEN 1 AND 10 THEN user_id END) AS raters
FROM anime_ratings GROUP BY anime_id
"""

RATINGS_PER_USER_SQL = """
SELECT user_id,
  count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS rated_rows,
  count(*) FILTER (WHERE rating = -1) AS unrated_rows,
  count(DISTINCT CASE WHEN rating BETWEEN 1 AND 10 THEN anime_id END) AS titles,
  avg(CASE WHEN rating BETWEEN 1 AND 10 THEN rating END) AS mean_rating
FROM anime_ratings GROUP BY user_id
"""

ACTIVITY_STATS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS n FROM ({RATED}) GROUP BY user_id),
i AS (SELECT anime_id, count(*) AS n FROM ({RATED}) GROUP BY anime_id)
SELECT 'user' AS entity, count(*) AS keys, avg(n) AS mean, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median FROM u
UNION ALL
SELECT 'item', count(*), avg(n), CAST(quantile_cont(n, 0.5) AS DOUBLE) FROM i
"""

RARE_ITEMS_SQL = f"""
SELECT anime_id, count(*) AS rated_rows FROM ({RATED}) GROUP BY anime_id HAVING count(*) < 5
"""

HEAVY_USERS_SQL = f"""
SELECT user_id, count(*) AS rated_rows FROM ({RATED}) GROUP BY user_id HAVING count(*) > 50
"""

LIGHT_USER_RATINGS_SQL = f"""
SELECT user_id, anime_id, rating FROM ({RATED})
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ({RATED}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 50)
"""

DUPLICATE_RATINGS_SQL = f"""
SELECT user_id, anime_id, count(*) AS rows, count(DISTINCT rating) AS distinct_ratings,
  min(rating) AS min_rating, max(rating) AS max_rating
FROM ({RATED}) GROUP BY user_id, anime_id HAVING count(*) > 1
"""

MEAN_RATING_CELLS_SQL = f"""
SELECT anime_id, user_id, avg(rating) AS rating, count(*) AS rows
FROM ({RATED}) GROUP BY anime_id, user_id
"""

ACTIVE_CORE_SQL = f"""
WITH r AS ({RATED}),
u AS (SELECT user_id FROM r GROUP BY user_id HAVING count(*) > 300),
i AS (SELECT anime_id FROM r GROUP BY anime_id HAVING count(*) > 2500)
SELECT user_id, anime_id, rating FROM r
WHERE user_id IN (SELECT user_id FROM u) AND anime_id IN (SELECT anime_id FROM i)
"""

IMPUTE_RATINGS_SQL = f"""
WITH core AS ({ACTIVE_CORE_SQL}),
cells AS (SELECT anime_id, user_id, avg(rating) AS rating FROM core GROUP BY anime_id, user_id),
items AS (SELECT anime_id, avg(rating) AS item_mean FROM cells GROUP BY anime_id),
users AS (SELECT DISTINCT user_id FROM cells)
SELECT i.anime_id, u.user_id, CAST(coalesce(c.rating, i.item_mean) AS DOUBLE) AS value,
  c.rating IS NULL AS filled
FROM items i CROSS JOIN users u LEFT JOIN cells c ON c.anime_id = i.anime_id AND c.user_id = u.user_id
"""

TOP_PREDICTIONS_PER_USER_SQL = f"""
WITH cells AS ({MEAN_RATING_CELLS_SQL}),
r AS (SELECT user_id, anime_id, rating AS score,
  row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id) AS rank FROM cells)
SELECT user_id, CAST(rank AS INTEGER) AS rank, anime_id, score FROM r WHERE rank <= 10
"""

DISTINCT_VALUES_SQL = """
SELECT 'anime' AS table_name, 'type' AS column_name, type AS value, count(*) AS rows FROM anime GROUP BY type
UNION ALL SELECT 'anime_meta', 'type', type, count(*) FROM anime_meta GROUP BY type
UNION ALL SELECT 'anime_meta', 'source', source, count(*) FROM anime_meta GROUP BY source
UNION ALL SELECT 'anime_meta', 'rating', rating, count(*) FROM anime_meta GROUP BY rating
UNION ALL SELECT 'anime_meta', 'status', status, count(*) FROM anime_meta GROUP BY status
UNION ALL SELECT 'user_meta', 'gender', gender, count(*) FROM user_meta GROUP BY gender
"""


def _histogram_sql(values: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS v FROM ({values}) WHERE x IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
         ELSE least(CAST(floor((v.v - b.lo) / (b.hi - b.lo) * {bins}) AS BIGINT) + 1, {bins}) END AS bin,
         count(*) AS rows
  FROM v, b GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT bins.bin, b.lo + (bins.bin - 1) * ((b.hi - b.lo) / {bins}) AS lower,
  b.lo + bins.bin * ((b.hi - b.lo) / {bins}) AS upper, coalesce(c.rows, 0) AS rows
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""


RATING_HISTOGRAM_SQL = _histogram_sql(f"SELECT rating AS x FROM ({RATED})", 10)

WEIGHTED_RATING_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT weighted_rating AS x FROM ({CATALOG_SQL})", 100)

GLOBAL_RATING_MEANS_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT (SELECT avg(avg_rating) FROM catalog) AS avg_rating_mean,
  (SELECT avg(weighted_rating) FROM catalog) AS weighted_rating_mean,
  (SELECT avg(rating) FROM ({RATED})) AS user_rating_mean
"""

RATINGS_BY_CATEGORY_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT 'type' AS dimension, type AS value, count(*) AS titles, avg(avg_rating) AS mean_avg_rating,
  avg(weighted_rating) AS mean_weighted_rating FROM catalog WHERE type IS NOT NULL GROUP BY type
UNION ALL SELECT 'source', source, count(*), avg(avg_rating), avg(weighted_rating)
  FROM catalog WHERE source IS NOT NULL GROUP BY source
UNION ALL SELECT 'rating_type', rating_type, count(*), avg(avg_rating), avg(weighted_rating)
  FROM catalog WHERE rating_type IS NOT NULL GROUP BY rating_type
"""

LABELS_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
pieces AS (
  SELECT anime_id, avg_rating, weighted_rating, 'genre' AS dimension,
    regexp_replace(unnest(string_split(genre, ',')), '^ ', '') AS label FROM catalog
  UNION ALL
  SELECT anime_id, avg_rating, weighted_rating, 'studio',
    regexp_replace(unnest(string_split(studio, ',')), '^ ', '') FROM catalog
  UNION ALL
  SELECT anime_id, avg_rating, weighted_rating, 'producer',
    regexp_replace(unnest(string_split(producer, ',')), '^ ', '') FROM catalog)
SELECT DISTINCT * FROM pieces
"""

RATINGS_BY_LABEL_SQL = f"""
SELECT dimension, label, count(*) AS titles, avg(avg_rating) AS mean_avg_rating,
  avg(weighted_rating) AS mean_weighted_rating
FROM ({LABELS_SQL}) GROUP BY dimension, label
"""

TOP_LABELS_SQL = f"""
WITH g AS ({RATINGS_BY_LABEL_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension
        ORDER BY round(mean_weighted_rating, 9) DESC, label) AS rank
      FROM g WHERE dimension IN ('studio', 'producer') AND mean_weighted_rating IS NOT NULL)
SELECT dimension, CAST(rank AS INTEGER) AS rank, label, titles, mean_weighted_rating FROM r WHERE rank <= 20
"""

LABEL_COMBINATIONS_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
g AS (SELECT anime_id, regexp_replace(unnest(string_split(genre, ',')), '^ ', '') AS genre, studio, producer FROM catalog),
s AS (SELECT anime_id, genre, regexp_replace(unnest(string_split(studio, ',')), '^ ', '') AS studio, producer FROM g)
SELECT anime_id, genre, studio, regexp_replace(unnest(string_split(producer, ',')), '^ ', '') AS producer FROM s
"""

LABEL_MEMBERSHIP_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
p AS (
  SELECT anime_id, 'studio' AS dimension, trim(unnest(string_split(studio, ',')), ' ') AS label FROM catalog
  UNION ALL
  SELECT anime_id, 'producer', trim(unnest(string_split(producer, ',')), ' ') FROM catalog)
SELECT DISTINCT anime_id, dimension, label FROM p WHERE label <> ''
"""

PROFILE_COVERAGE_SQL = f"""
WITH p AS (SELECT DISTINCT user_id FROM user_meta),
j AS (SELECT r.anime_id, p.user_id IS NOT NULL AS has FROM ({RATED}) r LEFT JOIN p USING (user_id))
SELECT count(*) AS rated_rows, count(*) FILTER (WHERE NOT has) AS rows_without_profile,
  count(*) FILTER (WHERE has) AS rows_with_profile,
  count(DISTINCT CASE WHEN has THEN anime_id END) AS titles_with_profile
FROM j
"""

RATER_INFLUENCE_SQL = """
WITH rated AS (SELECT * FROM anime_ratings WHERE rating BETWEEN 1 AND 10),
titles AS (SELECT anime_id, count(*) AS n, sum(rating) AS s FROM rated GROUP BY anime_id),
pairs AS (SELECT user_id, anime_id, count(*) AS own_n, sum(rating) AS own_s FROM rated GROUP BY user_id, anime_id),
moved AS (SELECT *, CASE WHEN n > own_n THEN round(abs(s / n - (s - own_s) / (n - own_n)), 9) END AS shift FROM pairs JOIN titles USING (anime_id))
SELECT user_id, CAST(sum(own_n) AS BIGINT) AS rated_rows, CAST(sum(own_n) - count(*) AS BIGINT) AS repeated_rows,
  count(shift) AS shared_titles, CAST(coalesce(sum(shift), 0) AS DOUBLE) AS total_shift
FROM moved GROUP BY user_id
"""
