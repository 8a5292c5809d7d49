-- both directions of frequent pairs with confidence at least 0.25
WITH clean_ratings AS (
  SELECT user_id, movie_name, rating, genre, line_no,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS release_year,
         regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''), '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'), '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS movie_name_normalized
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 10
),
basket_rows AS (SELECT DISTINCT user_id, movie_name_normalized AS item FROM clean_ratings WHERE rating >= 3.0),
bsplit AS (
  SELECT user_id, item,
         CASE WHEN pos <= (CASE WHEN n < 20 THEN n WHEN t2 < 15 OR t2 >= n THEN n ELSE t2 END) THEN 'train' ELSE 'test' END AS part
  FROM (SELECT *, CASE WHEN t1 < 15 THEN least(15, n - 1) ELSE t1 END AS t2 FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || item), item) AS pos,
              count(*) OVER (PARTITION BY user_id) AS n,
              CAST(floor(count(*) OVER (PARTITION BY user_id) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS t1
    FROM basket_rows))
),
btrain AS (SELECT user_id, item FROM bsplit WHERE part = 'train'),
btest AS (SELECT user_id, item FROM bsplit WHERE part = 'test'),
bn AS (SELECT count(DISTINCT user_id) AS n FROM btrain),
fitems AS (
  SELECT item, CAST(count(*) AS BIGINT) AS baskets, count(*) / any_value(bn.n) AS support
  FROM btrain, bn GROUP BY item HAVING count(*) >= floor(any_value(bn.n) * CAST(0.05 AS DOUBLE))
),
fpairs AS (
  SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS baskets, count(*) / any_value(bn.n) AS support
  FROM btrain a JOIN btrain b ON a.user_id = b.user_id AND a.item < b.item, bn
  WHERE a.item IN (SELECT item FROM fitems) AND b.item IN (SELECT item FROM fitems)
  GROUP BY a.item, b.item HAVING count(*) >= floor(any_value(bn.n) * CAST(0.05 AS DOUBLE))
),
rules AS (
  SELECT x.antecedent, x.consequent, x.support, x.baskets / fa.baskets AS confidence,
         (x.baskets / fa.baskets) / fc.support AS lift
  FROM (SELECT item_a AS antecedent, item_b AS consequent, baskets, support FROM fpairs
        UNION ALL SELECT item_b, item_a, baskets, support FROM fpairs) x
  JOIN fitems fa ON fa.item = x.antecedent JOIN fitems fc ON fc.item = x.consequent
  WHERE x.baskets >= fa.baskets * CAST(0.25 AS DOUBLE)
)
SELECT * FROM rules
