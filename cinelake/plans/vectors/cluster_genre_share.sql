-- per stand-in cluster and genre, the share of the cluster's tags
WITH clean_details AS (
  SELECT movie_link, title,
         regexp_replace(regexp_replace(description, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS description,
         CASE WHEN regexp_full_match(release_year, '[0-9]{4}') AND TRY_CAST(release_year AS BIGINT) BETWEEN 1900 AND 2030
              THEN release_year END AS release_year
  FROM movie_details
  WHERE scrape_status = 'success' AND movie_link IS NOT NULL AND title IS NOT NULL
),
clean_ratings AS (
  SELECT user_id, movie_name, rating, genre, line_no,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS release_year,
         regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''), '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'), '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS movie_name_normalized
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 10
),
ratings_per_movie AS (
  SELECT movie_name_normalized AS title_normalized,
         arg_min_null(movie_name, line_no) AS lm_movie_name_original,
         arg_min_null(genre, line_no) AS lm_genre,
         arg_min_null(release_year, line_no) AS lm_release_year,
         avg(rating) AS lm_avg_rating,
         list(rating ORDER BY line_no) AS lm_ratings_list,
         list(user_id ORDER BY line_no) AS lm_user_ids_list,
         CAST(count(*) AS BIGINT) AS lm_rating_count
  FROM clean_ratings GROUP BY movie_name_normalized
),
films AS (
  SELECT DISTINCT d.movie_link, d.title, coalesce(regexp_replace(regexp_replace(lower(regexp_replace(d.title, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '') AS title_normalized FROM clean_details d
), points AS (
  SELECT DISTINCT v.movie_link, v.embedding[1] AS x, v.embedding[2] AS y, CAST(list_position(list_slice(v.embedding, 1, 19), list_max(list_slice(v.embedding, 1, 19))) - 1 AS BIGINT) AS cluster, g.genre
  FROM movie_vectors v JOIN films f ON f.movie_link = v.movie_link
  JOIN ratings_per_movie r ON r.title_normalized = f.title_normalized,
  LATERAL (SELECT unnest(string_split(r.lm_genre, '|')) AS genre) g
  WHERE v.embedding IS NOT NULL AND g.genre IS NOT NULL AND g.genre NOT IN ('Unknown', '(no genres listed)')
),
counts AS (SELECT cluster, genre, CAST(count(*) AS BIGINT) AS count FROM points GROUP BY 1, 2)
SELECT cluster, genre, count, 100.0 * count / sum(count) OVER (PARTITION BY cluster) AS pct FROM counts
