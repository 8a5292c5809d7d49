-- per genre and year: number and mean grade of reviews, with the mean of the year before
WITH clean_ratings AS (
  SELECT user_id, movie_name, rating, genre, line_no,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS release_year,
         regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''), '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'), '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS movie_name_normalized
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 10
),
grades(grade, value) AS (
  VALUES ('A+', 5.0), ('A', 4.5), ('A-', 4.0), ('B+', 3.5), ('B', 3.0), ('B-', 2.5), ('C+', 2.0),
         ('C', 1.5), ('C-', 1.0), ('D+', 0.7), ('D', 0.5), ('D-', 0.3), ('F', 0.0)
), clean_reviews AS (
  SELECT r.*, CAST(g.value AS DOUBLE) AS review_score_numeric
  FROM reviews r JOIN grades g ON g.grade = regexp_replace(r.review_score, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
  WHERE r.movie_link IS NOT NULL AND r.critic_name IS NOT NULL AND r.review_type IS NOT NULL AND r.review_content IS NOT NULL
),
clean_details AS (
  SELECT movie_link, title,
         regexp_replace(regexp_replace(description, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS description,
         CASE WHEN regexp_full_match(release_year, '[0-9]{4}') AND TRY_CAST(release_year AS BIGINT) BETWEEN 1900 AND 2030
              THEN release_year END AS release_year
  FROM movie_details
  WHERE scrape_status = 'success' AND movie_link IS NOT NULL AND title IS NOT NULL
),
clean_credits AS (
  SELECT * FROM credits
  WHERE actor IS NOT NULL AND film IS NOT NULL AND year IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
    AND rating BETWEEN 0 AND 10 AND year BETWEEN 1900 AND 2030 AND votes >= 0
),
reviews_per_movie AS (
  SELECT movie_link,
         list(critic_name ORDER BY line_no) AS rt_critics_list,
         list(publisher_name ORDER BY line_no) AS rt_publishers_list,
         list(review_content ORDER BY line_no) AS rt_reviews_list,
         list(review_score_numeric ORDER BY line_no) AS rt_review_scores_list,
         avg(review_score_numeric) AS rt_avg_review_score,
         CAST(count(*) FILTER (WHERE top_critic) AS BIGINT) AS rt_top_critic_count,
         CAST(count(*) AS BIGINT) AS rt_review_count
  FROM clean_reviews GROUP BY movie_link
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
), film_tags AS (
  SELECT DISTINCT d.movie_link, unnest(string_split(r.lm_genre, '|')) AS genre
  FROM clean_details d
  JOIN ratings_per_movie r ON r.title_normalized = coalesce(regexp_replace(regexp_replace(lower(regexp_replace(d.title, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '')
), tagged AS (
  SELECT coalesce(t.genre, 'Unknown') AS genre, year(r.review_date) AS year, r.review_score_numeric AS score
  FROM clean_reviews r LEFT JOIN film_tags t ON t.movie_link = r.movie_link WHERE r.review_date IS NOT NULL
  UNION ALL
  SELECT 'all', year(review_date), review_score_numeric FROM clean_reviews WHERE review_date IS NOT NULL
), years AS (
  SELECT genre, year, count(*) AS reviews, avg(score) AS avg_score FROM tagged GROUP BY genre, year
)
SELECT y.genre, y.year, y.reviews, y.avg_score, p.avg_score AS previous_score
FROM years y LEFT JOIN years p ON p.genre = y.genre AND p.year = y.year - 1
