"""Equivalent SQL (DuckDB dialect) for the catalog jobs.

Each constant states in plain SQL what the matching job returns, over views
named after the raw tables.  The tests run them in DuckDB and compare results
with the Spark jobs.
"""

TITLE_CASE = ("array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
              "lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")

CATALOG_SQL = f"""
WITH meta AS (SELECT DISTINCT * FROM anime_meta),
counts AS (
  SELECT anime_id, count(*) AS num_ratings FROM anime_ratings
  WHERE rating BETWEEN 1 AND 10 GROUP BY anime_id),
consts AS (
  SELECT quantile_cont(members, 0.8) AS m, avg(rating) AS c FROM anime)
SELECT a.anime_id,
  CASE WHEN a.name IS NOT NULL THEN {TITLE_CASE.format(c='a.name')} END AS name,
  a.episodes, a.rating AS avg_rating, a.members,
  CASE WHEN m.title_english IS NOT NULL THEN {TITLE_CASE.format(c='m.title_english')} END AS title_english,
  coalesce('https://cdn.example.net/images' || string_split(m.image_url, '/images')[2], 'NA') AS image_url,
  m.type, m.source,
  CASE m.rating WHEN 'G - All Ages' THEN 'G' WHEN 'PG - Children' THEN 'PG'
    WHEN 'PG-13 - Teens 13 or older' THEN 'PG-13' WHEN 'R - 17+ (violence & profanity)' THEN 'R'
    WHEN 'R+ - Mild Nudity' THEN 'R+' WHEN 'Rx - Hentai' THEN 'RX' ELSE 'Unknown' END AS rating_type,
  coalesce(m.genre, 'Unknown') AS genre, coalesce(m.studio, 'Unknown') AS studio,
  coalesce(m.producer, 'Unknown') AS producer,
  m.status, m.aired, m.duration, m.opening_theme, m.ending_theme, m.rank, m.popularity, m.favorites,
  n.num_ratings,
  (a.members * a.rating + consts.m * consts.c) / (a.members + consts.m) AS weighted_rating
FROM anime a LEFT JOIN meta m USING (anime_id) LEFT JOIN counts n USING (anime_id), consts
"""

MOST_POPULAR_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, anime_id) AS INTEGER) AS rank,
  anime_id, name, title_english, image_url, weighted_rating
FROM catalog WHERE weighted_rating IS NOT NULL
ORDER BY weighted_rating DESC, anime_id LIMIT 10
"""

TITLE_LOOKUP_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT anime_id, name, title_english, type, image_url FROM catalog
"""

SEARCH_SEASON_TV_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT anime_id, name, title_english, type, image_url FROM catalog
WHERE (coalesce(regexp_matches(name, 'Season'), false)
       OR coalesce(regexp_matches(title_english, 'Season'), false))
  AND type IN ('TV', 'OVA', 'ONA')
"""

TITLES_WITHOUT_RATINGS_SQL = f"""
WITH catalog AS ({CATALOG_SQL})
SELECT anime_id, name, type, members, avg_rating FROM catalog WHERE num_ratings IS NULL
"""

MOST_POPULAR_BY_GENRE_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
g AS (
  SELECT DISTINCT anime_id, name, weighted_rating,
    regexp_replace(unnest(string_split(genre, ',')), '^ ', '') AS genre
  FROM catalog WHERE weighted_rating IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(weighted_rating, 9) DESC, anime_id) AS rank
  FROM g)
SELECT genre, CAST(rank AS INTEGER) AS rank, anime_id, name, weighted_rating FROM r WHERE rank <= 10
"""

_LABEL_SET = "list_sort(list_distinct(list_filter(list_transform(string_split({}, ','), lambda x: trim(x)), lambda x: x <> '')))"

MERGE_TITLE_SOURCES_SQL = f"""
WITH a AS (
  SELECT DISTINCT anime_id, name, type, genre, {_LABEL_SET.format('genre')} AS labels,
    CASE WHEN regexp_full_match(episodes, '[0-9]+') THEN nullif(TRY_CAST(episodes AS BIGINT), 0) END AS episodes FROM anime),
m AS (
  SELECT DISTINCT anime_id, title AS name, type, genre, {_LABEL_SET.format('genre')} AS labels,
    CASE WHEN episodes > 0 THEN episodes END AS episodes FROM anime_meta)
SELECT coalesce(a.anime_id, m.anime_id) AS anime_id,
  CASE WHEN m.anime_id IS NULL THEN 'anime' WHEN a.anime_id IS NULL THEN 'anime_meta' ELSE 'both' END AS found_in,
  coalesce(a.name, m.name) AS name, coalesce(m.type, a.type) AS type, coalesce(a.episodes, m.episodes) AS episodes, coalesce(m.genre, a.genre) AS genre,
  coalesce(a.name <> m.name, false) AS name_differs, coalesce(a.type <> m.type, false) AS type_differs,
  coalesce(a.episodes <> m.episodes, false) AS episodes_differ, coalesce(a.labels <> m.labels, false) AS genre_differs
FROM a FULL JOIN m ON a.anime_id = m.anime_id
"""
