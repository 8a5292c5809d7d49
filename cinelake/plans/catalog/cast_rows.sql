-- (film, actor) rows rebuilt from the merged catalog's actor lists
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
),
cast_per_movie AS (
  SELECT coalesce(regexp_replace(regexp_replace(lower(regexp_replace(film, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '') AS title_normalized,
         arg_min_null(film, line_no) AS af_film_original,
         arg_min_null(year, line_no) AS af_year,
         arg_min_null(rating, line_no) AS af_rating,
         arg_min_null(votes, line_no) AS af_votes,
         arg_min_null(film_id, line_no) AS af_film_id,
         list(actor ORDER BY line_no) AS af_actors_list,
         list(actor_id ORDER BY line_no) AS af_actor_ids_list,
         CAST(count(*) AS BIGINT) AS af_actor_count
  FROM clean_credits GROUP BY 1
),
details_with_reviews AS (
  SELECT d.movie_link, d.title, d.description, d.release_year,
         r.rt_critics_list, r.rt_publishers_list, r.rt_reviews_list, r.rt_review_scores_list,
         r.rt_avg_review_score, r.rt_top_critic_count, r.rt_review_count,
         coalesce(regexp_replace(regexp_replace(lower(regexp_replace(d.title, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '') AS title_normalized,
         TRY_CAST(d.release_year AS BIGINT) AS rt_release_year
  FROM clean_details d LEFT JOIN reviews_per_movie r ON r.movie_link = d.movie_link
),
merged AS (
  SELECT title_normalized,
         coalesce(d.title, r.lm_movie_name_original, c.af_film_original) AS movie_title,
         coalesce(d.rt_release_year, c.af_year, r.lm_release_year) AS release_year,
         d.movie_link, d.title, d.description,
         d.rt_critics_list, d.rt_publishers_list, d.rt_reviews_list, d.rt_review_scores_list,
         d.rt_avg_review_score, d.rt_top_critic_count, d.rt_review_count, d.rt_release_year,
         r.lm_movie_name_original, r.lm_genre, r.lm_release_year, r.lm_avg_rating, r.lm_ratings_list,
         r.lm_user_ids_list, r.lm_rating_count,
         c.af_film_original, c.af_year, c.af_rating, c.af_votes, c.af_film_id, c.af_actors_list,
         c.af_actor_ids_list, c.af_actor_count,
         d.movie_link IS NOT NULL AS has_details,
         r.lm_rating_count IS NOT NULL AS has_ratings,
         c.af_actor_count IS NOT NULL AS has_credits
  FROM details_with_reviews d
  FULL OUTER JOIN ratings_per_movie r USING (title_normalized)
  FULL OUTER JOIN cast_per_movie c USING (title_normalized)
)
SELECT film, actor FROM (
  SELECT CASE WHEN coalesce(af_film_original, '') <> '' THEN af_film_original ELSE movie_title END AS film,
         regexp_replace(a.actor, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS actor
  FROM merged, unnest(af_actors_list) AS a(actor)
  WHERE has_credits
) WHERE film IS NOT NULL AND actor IS NOT NULL AND actor <> ''
