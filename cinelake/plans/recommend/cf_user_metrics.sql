-- per user error and precision at ten of held-out predictions
WITH clean_ratings AS (
  SELECT user_id, movie_name, rating, genre, line_no,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS release_year,
         regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''), '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'), '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS movie_name_normalized
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 10
),
dedup AS (
  SELECT user_id, movie_name_normalized AS item, avg(rating) AS rating FROM clean_ratings GROUP BY 1, 2
),
split AS (
  SELECT user_id, item, rating,
         CASE WHEN pos <= (CASE WHEN n < 20 THEN n WHEN t2 < 15 OR t2 >= n THEN n ELSE t2 END) THEN 'train' ELSE 'test' END AS part
  FROM (SELECT *, CASE WHEN t1 < 15 THEN least(15, n - 1) ELSE t1 END AS t2 FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || item), item) AS pos,
              count(*) OVER (PARTITION BY user_id) AS n,
              CAST(floor(count(*) OVER (PARTITION BY user_id) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS t1
    FROM dedup))
),
train AS (SELECT user_id, item, rating FROM split WHERE part = 'train'),
test AS (SELECT user_id, item, rating FROM split WHERE part = 'test'),
tsims_norms AS (
  SELECT item, sqrt(sum(rating * rating)) AS norm FROM train GROUP BY item
), tsims AS (
  SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS common_users,
         sum(a.rating * b.rating) / (na.norm * nb.norm) AS similarity
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.item < b.item
  JOIN tsims_norms na ON na.item = a.item JOIN tsims_norms nb ON nb.item = b.item
  GROUP BY a.item, b.item, na.norm, nb.norm HAVING count(*) >= 2
),
tnbrs AS (
  SELECT item_a AS item, item_b AS neighbor, similarity FROM tsims
  UNION ALL SELECT item_b, item_a, similarity FROM tsims
),
pred AS (
  SELECT user_id, target AS item, sum(similarity * rating) / sum(similarity) AS predicted, any_value(actual) AS actual
  FROM (
    SELECT te.user_id, te.item AS target, nb.neighbor AS other, nb.similarity, h.rating, te.rating AS actual,
           row_number() OVER (PARTITION BY te.user_id, te.item ORDER BY nb.similarity DESC, nb.neighbor) AS k
    FROM test te JOIN tnbrs nb ON nb.item = te.item AND nb.similarity > 0
    JOIN train h ON h.user_id = te.user_id AND h.item = nb.neighbor)
  WHERE k <= 20 GROUP BY user_id, target
),
metrics AS (
  SELECT user_id, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse, avg(abs(predicted - actual)) AS mae,
         CAST(count(*) AS BIGINT) AS predictions,
         CAST(count(*) FILTER (WHERE r <= 10 AND actual >= 4.0) AS DOUBLE) / least(10, count(*)) AS precision_at_k
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, item) AS r FROM pred)
  GROUP BY user_id
)
SELECT * FROM metrics
