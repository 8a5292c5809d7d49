-- five unreviewed films closest to each critic's liked-film vector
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
liked AS (SELECT * FROM attached WHERE review_score_numeric > 3.0),
mean_profile_elems AS (
  SELECT critic_name, i, avg(x) AS v FROM (
    SELECT critic_name, generate_subscripts(embedding, 1) AS i, unnest(embedding) * 1.0 AS x FROM liked)
  GROUP BY critic_name, i
), mean_profile AS (
  SELECT e.critic_name, list(e.v ORDER BY e.i) AS profile, CAST(c.n AS BIGINT) AS n
  FROM mean_profile_elems e JOIN (SELECT critic_name, count(*) AS n FROM liked GROUP BY 1) c USING (critic_name)
  GROUP BY e.critic_name, c.n
),
candidates AS (
  SELECT p.critic_name, v.movie_link, list_sum(list_transform(list_zip(p.profile, v.embedding), lambda q: q[1] * q[2])) / (sqrt(list_sum(list_transform(list_zip(p.profile, p.profile), lambda q: q[1] * q[2]))) * sqrt(list_sum(list_transform(list_zip(v.embedding, v.embedding), lambda q: q[1] * q[2])))) AS score
  FROM mean_profile p, movie_vectors v
  WHERE v.embedding IS NOT NULL AND list_sum(list_transform(list_zip(p.profile, p.profile), lambda q: q[1] * q[2])) > 0 AND list_sum(list_transform(list_zip(v.embedding, v.embedding), lambda q: q[1] * q[2])) > 0
    AND NOT EXISTS (SELECT 1 FROM clean_reviews r WHERE r.critic_name = p.critic_name AND r.movie_link = v.movie_link)
), ranked AS (
  SELECT critic_name, row_number() OVER (PARTITION BY critic_name ORDER BY score DESC, movie_link) AS rank, movie_link, score
  FROM candidates
)
SELECT critic_name, CAST(rank AS BIGINT) AS rank, movie_link, score FROM ranked WHERE rank <= 5
