"""Equivalent SQL (DuckDB dialect) for the collaborative list jobs."""

from sparkrec.plans.catalog_sql import CATALOG_SQL

CELLS = ("SELECT user_id, anime_id, avg(rating) AS rating FROM anime_ratings "
         "WHERE rating BETWEEN 1 AND 10 GROUP BY user_id, anime_id")


def _also_liked_sql(n: int, order: str) -> str:
    return f"""
WITH catalog AS ({CATALOG_SQL}),
cells AS ({CELLS}),
fans AS (
  SELECT anime_id AS seed_id, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY rating DESC, user_id) AS rn FROM cells)
  WHERE rn <= {n}),
picks AS (
  SELECT user_id, anime_id, rating AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id) AS rn FROM cells)
  WHERE rn <= {n}),
cand AS (SELECT f.seed_id, p.anime_id, p.score FROM fans f JOIN picks p USING (user_id)
         WHERE p.anime_id <> f.seed_id),
per AS (SELECT seed_id, anime_id, count(*) AS votes, avg(score) AS avg_score FROM cand GROUP BY seed_id, anime_id),
consts AS (SELECT seed_id, quantile_cont(votes, 0.8) AS m, avg(avg_score) AS c FROM per GROUP BY seed_id),
scored AS (SELECT per.*, (votes * avg_score + m * c) / (votes + m) AS weighted_score
           FROM per JOIN consts USING (seed_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY {order}, anime_id) AS rank FROM scored)
SELECT r.seed_id, CAST(r.rank AS INTEGER) AS rank, r.anime_id, c.name, r.votes, r.avg_score, r.weighted_score
FROM ranked r LEFT JOIN catalog c USING (anime_id) WHERE r.rank <= 10
"""


ALSO_LIKED_BY_SCORE_SQL = _also_liked_sql(10, "round(weighted_score, 9) DESC")
ALSO_LIKED_BY_VOTES_SQL = _also_liked_sql(50, "votes DESC, round(weighted_score, 9) DESC")

USER_PICKS_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
cells AS ({CELLS}),
picks AS (
  SELECT user_id, anime_id, rating AS score,
    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id) AS rank FROM cells)
SELECT p.user_id, CAST(p.rank AS INTEGER) AS rank, p.anime_id, p.score, c.name, c.title_english, c.type
FROM picks p LEFT JOIN catalog c USING (anime_id) WHERE p.rank <= 50
"""

RECOMMENDATION_FILES_SQL = f"""
WITH cells AS ({CELLS}),
picks AS (
  SELECT user_id, anime_id, rating AS score,
    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id) AS rank FROM cells)
SELECT user_id, CAST(rank AS INTEGER) AS rank, anime_id, score FROM picks WHERE rank <= 50
"""

POPULAR_BY_AUDIENCE_SQL = f"""
WITH cells AS ({CELLS}),
members AS (
  SELECT user_id, 'gender' AS dimension, gender AS value FROM user_meta WHERE gender IS NOT NULL
  UNION
  SELECT user_id, 'birth_decade', CAST(year(birth_date) // 10 * 10 AS VARCHAR) FROM user_meta WHERE birth_date <> DATE '1900-01-01'),
votes AS (
  SELECT dimension, value, anime_id, any_value(a.name) AS name, count(*) AS votes, avg(c.rating) AS avg_rating
  FROM cells c JOIN members USING (user_id) JOIN (SELECT anime_id, name FROM anime) a USING (anime_id)
  GROUP BY dimension, value, anime_id),
overall AS (SELECT dimension, value, quantile_cont(votes, 0.8) AS m, avg(avg_rating) AS c FROM votes GROUP BY dimension, value),
scored AS (SELECT *, (votes * avg_rating + m * c) / (votes + m) AS weighted_rating FROM votes JOIN overall USING (dimension, value)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension, value ORDER BY round(weighted_rating, 9) DESC, anime_id) AS rank FROM scored)
SELECT dimension, value, CAST(rank AS INTEGER) AS rank, anime_id, name, votes, avg_rating, weighted_rating FROM ranked WHERE rank <= 10
"""

# For related titles without quotes or brackets in their names.
NEXT_IN_SERIES_SQL = f"""
WITH cells AS ({CELLS}),
links AS (
  SELECT DISTINCT anime_id AS after_id, CAST(unnest(regexp_extract_all(
    regexp_extract(related, '''Sequel'': \\[([^\\]]*)\\]', 1), '''id'': ([0-9]+), ''type'': ''anime''', 1)) AS BIGINT) AS anime_id
  FROM anime_meta),
found AS (
  SELECT c.user_id, l.anime_id, l.after_id, c.rating AS after_rating,
    row_number() OVER (PARTITION BY c.user_id, l.anime_id ORDER BY round(c.rating, 9) DESC, l.after_id) AS rn
  FROM cells c JOIN links l ON c.anime_id = l.after_id)
SELECT f.user_id, f.anime_id, a.name, f.after_id, f.after_rating
FROM found f JOIN anime a USING (anime_id) ANTI JOIN cells c ON c.user_id = f.user_id AND c.anime_id = f.anime_id WHERE rn = 1
"""

ITEM_CF_RECOMMEND_USERS_SQL = """
WITH cells AS (
  SELECT r.user_id, r.anime_id, avg(r.rating) AS rating
  FROM anime_ratings r SEMI JOIN anime a ON a.anime_id = r.anime_id
  WHERE r.rating BETWEEN 1 AND 10 GROUP BY ALL
), titles AS (
  SELECT anime_id, avg(rating) AS mean, min(rating) < max(rating) AS varied FROM cells GROUP BY anime_id
), moved AS (
  SELECT user_id, anime_id, rating - mean AS dev, varied FROM cells JOIN titles USING (anime_id)
), spread AS (
  SELECT anime_id, sqrt(sum(dev * dev)) AS length FROM moved WHERE varied GROUP BY anime_id
), sims AS (
  SELECT s.anime_id AS s, t.anime_id AS t, round(sum(s.dev * t.dev) / any_value(ls.length * lt.length), 9) AS sim
  FROM moved s JOIN moved t USING (user_id)
  JOIN spread ls ON ls.anime_id = s.anime_id JOIN spread lt ON lt.anime_id = t.anime_id
  GROUP BY ALL
), weighted AS (
  SELECT m.user_id, x.t AS anime_id, sum(x.sim * m.dev) AS moved_by, sum(abs(x.sim)) AS weight
  FROM moved m JOIN sims x ON x.s = m.anime_id GROUP BY ALL
), predicted AS (
  SELECT u.user_id, t.anime_id, t.mean + coalesce(CASE WHEN w.weight > 0 THEN w.moved_by / w.weight END, 0) AS prediction
  FROM (SELECT DISTINCT user_id FROM cells) u CROSS JOIN titles t
  ANTI JOIN cells c ON c.user_id = u.user_id AND c.anime_id = t.anime_id
  LEFT JOIN weighted w ON w.user_id = u.user_id AND w.anime_id = t.anime_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, anime_id)::INT AS rank FROM predicted
)
SELECT user_id, rank, anime_id, name, prediction FROM ranked JOIN anime USING (anime_id) WHERE rank <= 10
"""
