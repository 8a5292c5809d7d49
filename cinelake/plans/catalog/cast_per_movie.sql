-- per plain title key of the film: first credit's fields, aligned actor lists, credit count
WITH clean_credits AS (
  SELECT * FROM credits
  WHERE actor IS NOT NULL AND film IS NOT NULL AND year IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
    AND rating BETWEEN 0 AND 10 AND year BETWEEN 1900 AND 2030 AND votes >= 0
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
)
SELECT * FROM cast_per_movie
