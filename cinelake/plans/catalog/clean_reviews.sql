-- complete reviews whose stripped score is one of the thirteen letter grades, with its value
WITH g(grade, value) AS (
  VALUES ('A+', 5.0), ('A', 4.5), ('A-', 4.0), ('B+', 3.5), ('B', 3.0), ('B-', 2.5), ('C+', 2.0),
         ('C', 1.5), ('C-', 1.0), ('D+', 0.7), ('D', 0.5), ('D-', 0.3), ('F', 0.0)
)
SELECT r.line_no, r.movie_link, r.critic_name, r.top_critic, r.publisher_name, r.review_type, r.review_score,
       r.review_date, r.review_content, CAST(g.value AS DOUBLE) AS review_score_numeric
FROM reviews r
JOIN g ON g.grade = regexp_replace(r.review_score, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
WHERE r.movie_link IS NOT NULL AND r.critic_name IS NOT NULL AND r.review_type IS NOT NULL AND r.review_content IS NOT NULL
