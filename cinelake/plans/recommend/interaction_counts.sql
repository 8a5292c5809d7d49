-- rows, distinct users and items overall and per split part
WITH clean_ratings AS (
  SELECT user_id, movie_name, rating, genre, line_no,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS release_year,
         regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''), '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'), '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS movie_name_normalized
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 10
),
dedup AS (
  SELECT user_id, movie_name_normalized AS item, avg(rating) AS rating FROM clean_ratings GROUP BY 1, 2
),
split AS (
  SELECT user_id, item, rating,
         CASE WHEN pos <= (CASE WHEN n < 20 THEN n WHEN t2 < 15 OR t2 >= n THEN n ELSE t2 END) THEN 'train' ELSE 'test' END AS part
  FROM (SELECT *, CASE WHEN t1 < 15 THEN least(15, n - 1) ELSE t1 END AS t2 FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || item), item) AS pos,
              count(*) OVER (PARTITION BY user_id) AS n,
              CAST(floor(count(*) OVER (PARTITION BY user_id) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS t1
    FROM dedup))
)
SELECT 'all' AS part, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT item) AS BIGINT) AS items FROM split
UNION ALL
SELECT part, CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT), CAST(count(DISTINCT item) AS BIGINT) FROM split GROUP BY part
