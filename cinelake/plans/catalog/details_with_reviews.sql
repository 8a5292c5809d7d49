-- cleaned details with the review roll-up by link, plain key and integer year
WITH grades(grade, value) AS (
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
details_with_reviews AS (
  SELECT d.movie_link, d.title, d.description, d.release_year,
         r.rt_critics_list, r.rt_publishers_list, r.rt_reviews_list, r.rt_review_scores_list,
         r.rt_avg_review_score, r.rt_top_critic_count, r.rt_review_count,
         coalesce(regexp_replace(regexp_replace(lower(regexp_replace(d.title, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '') AS title_normalized,
         TRY_CAST(d.release_year AS BIGINT) AS rt_release_year
  FROM clean_details d LEFT JOIN reviews_per_movie r ON r.movie_link = d.movie_link
)
SELECT movie_link, title, title_normalized, rt_release_year, rt_review_count, rt_avg_review_score, rt_top_critic_count
FROM details_with_reviews
