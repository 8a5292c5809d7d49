-- per critic with five or more rows the score-weighted vector sum
WITH grades(grade, value) AS (
  VALUES ('A+', 5.0), ('A', 4.5), ('A-', 4.0), ('B+', 3.5), ('B', 3.0), ('B-', 2.5), ('C+', 2.0),
         ('C', 1.5), ('C-', 1.0), ('D+', 0.7), ('D', 0.5), ('D-', 0.3), ('F', 0.0)
), clean_reviews AS (
  SELECT r.*, CAST(g.value AS DOUBLE) AS review_score_numeric
  FROM reviews r JOIN grades g ON g.grade = regexp_replace(r.review_score, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
  WHERE r.movie_link IS NOT NULL AND r.critic_name IS NOT NULL AND r.review_type IS NOT NULL AND r.review_content IS NOT NULL
),
attached AS (
  SELECT r.line_no, r.critic_name, r.movie_link, r.review_score_numeric, v.embedding
  FROM clean_reviews r JOIN movie_vectors v ON v.movie_link = r.movie_link WHERE v.embedding IS NOT NULL
),
heavy AS (SELECT * FROM attached WHERE critic_name IN (SELECT critic_name FROM attached GROUP BY 1 HAVING count(*) >= 5)),
weighted_profile_elems AS (
  SELECT critic_name, i, sum(x) AS v FROM (
    SELECT critic_name, generate_subscripts(embedding, 1) AS i, unnest(embedding) * ((review_score_numeric - 2.5) / 2.5) AS x FROM heavy)
  GROUP BY critic_name, i
), weighted_profile AS (
  SELECT e.critic_name, list(e.v ORDER BY e.i) AS profile, CAST(c.n AS BIGINT) AS n
  FROM weighted_profile_elems e JOIN (SELECT critic_name, count(*) AS n FROM heavy GROUP BY 1) c USING (critic_name)
  GROUP BY e.critic_name, c.n
)
SELECT * FROM weighted_profile
