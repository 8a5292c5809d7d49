-- twenty equal-width bins of item-pair similarities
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
sims_norms AS (
  SELECT item, sqrt(sum(rating * rating)) AS norm FROM dedup GROUP BY item
), sims AS (
  SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS common_users,
         sum(a.rating * b.rating) / (na.norm * nb.norm) AS similarity
  FROM dedup a JOIN dedup b ON a.user_id = b.user_id AND a.item < b.item
  JOIN sims_norms na ON na.item = a.item JOIN sims_norms nb ON nb.item = b.item
  GROUP BY a.item, b.item, na.norm, nb.norm HAVING count(*) >= 2
)
, r AS (SELECT min(similarity) AS lo, max(similarity) AS hi FROM sims)
, b AS (
  SELECT CAST(CASE WHEN r.hi > r.lo THEN least(20, 1 + floor(20 * (s.similarity - r.lo) / (r.hi - r.lo))) ELSE 1 END AS BIGINT) AS bin
  FROM sims s, r)
SELECT g.bin, r.lo + (r.hi - r.lo) * (g.bin - 1) / 20.0 AS lower, r.lo + (r.hi - r.lo) * g.bin / 20.0 AS upper,
       CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM r, (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 21)) g
LEFT JOIN (SELECT bin, count(*) AS count FROM b GROUP BY bin) c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
