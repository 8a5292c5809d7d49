-- histogram of the top critic's liked-profile cosine to every film, by reviewed or not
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
top AS (SELECT critic_name FROM clean_reviews GROUP BY 1 ORDER BY count(*) DESC, critic_name LIMIT 1),
liked AS (SELECT * FROM attached WHERE review_score_numeric > 3.0 AND critic_name IN (SELECT critic_name FROM top)),
mean_profile_elems AS (
  SELECT critic_name, i, avg(x) AS v FROM (
    SELECT critic_name, generate_subscripts(embedding, 1) AS i, unnest(embedding) * 1.0 AS x FROM liked)
  GROUP BY critic_name, i
), mean_profile AS (
  SELECT e.critic_name, list(e.v ORDER BY e.i) AS profile, CAST(c.n AS BIGINT) AS n
  FROM mean_profile_elems e JOIN (SELECT critic_name, count(*) AS n FROM liked GROUP BY 1) c USING (critic_name)
  GROUP BY e.critic_name, c.n
),
sims AS (
  SELECT EXISTS (SELECT 1 FROM clean_reviews r, top t WHERE r.critic_name = t.critic_name AND r.movie_link = v.movie_link) AS seen,
         list_sum(list_transform(list_zip(p.profile, v.embedding), lambda q: q[1] * q[2])) / (sqrt(list_sum(list_transform(list_zip(p.profile, p.profile), lambda q: q[1] * q[2]))) * sqrt(list_sum(list_transform(list_zip(v.embedding, v.embedding), lambda q: q[1] * q[2])))) AS score
  FROM movie_vectors v, mean_profile p WHERE v.embedding IS NOT NULL
), r AS (SELECT seen, min(score) AS lo, max(score) AS hi FROM sims WHERE score IS NOT NULL GROUP BY seen)
, b AS (
  SELECT s.seen, CAST(CASE WHEN r.hi > r.lo THEN least(20, 1 + floor(20 * (s.score - r.lo) / (r.hi - r.lo))) ELSE 1 END AS BIGINT) AS bin
  FROM sims s JOIN r USING (seen) WHERE s.score IS NOT NULL)
SELECT r.seen, g.bin, r.lo + (r.hi - r.lo) * (g.bin - 1) / 20.0 AS lower, r.lo + (r.hi - r.lo) * g.bin / 20.0 AS upper,
       CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM r CROSS JOIN (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 21)) g
LEFT JOIN (SELECT seen, bin, count(*) AS count FROM b GROUP BY seen, bin) c ON c.seen = r.seen AND c.bin = g.bin
