-- the most active user's seeded first ratings as input, the rest eval; everyone else train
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
)
, chosen AS (SELECT user_id FROM dedup GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
, mine AS (
  SELECT d.*, row_number() OVER (ORDER BY md5('42:' || d.user_id || ':' || d.item), d.item) AS pos, count(*) OVER () AS n
  FROM dedup d JOIN chosen c USING (user_id))
SELECT user_id, item, rating, CASE WHEN pos <= greatest(1, floor(n * CAST(0.8 AS DOUBLE))) THEN 'input' ELSE 'eval' END AS part FROM mine
UNION ALL
SELECT user_id, item, rating, 'train' FROM dedup WHERE user_id NOT IN (SELECT user_id FROM chosen)
