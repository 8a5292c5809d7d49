-- review roll-up lists joined by a pipe, null elements written None
WITH grades(grade, value) AS (
  VALUES ('A+', 5.0), ('A', 4.5), ('A-', 4.0), ('B+', 3.5), ('B', 3.0), ('B-', 2.5), ('C+', 2.0),
         ('C', 1.5), ('C-', 1.0), ('D+', 0.7), ('D', 0.5), ('D-', 0.3), ('F', 0.0)
), clean_reviews AS (
  SELECT r.*, CAST(g.value AS DOUBLE) AS review_score_numeric
  FROM reviews r JOIN grades g ON g.grade = regexp_replace(r.review_score, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
  WHERE r.movie_link IS NOT NULL AND r.critic_name IS NOT NULL AND r.review_type IS NOT NULL AND r.review_content IS NOT NULL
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
)
SELECT movie_link,
       array_to_string(list_transform(rt_critics_list, lambda x: coalesce(CAST(x AS VARCHAR), 'None')), '|') AS rt_critics_list,
       array_to_string(list_transform(rt_publishers_list, lambda x: coalesce(CAST(x AS VARCHAR), 'None')), '|') AS rt_publishers_list,
       array_to_string(list_transform(rt_review_scores_list, lambda x: coalesce(CAST(x AS VARCHAR), 'None')), '|') AS rt_review_scores_list,
       rt_review_count
FROM reviews_per_movie
