-- the item whose four nearest neighbours are closest on average, with them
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
),
nbrs AS (
  SELECT item_a AS item, item_b AS neighbor, similarity FROM sims
  UNION ALL SELECT item_b, item_a, similarity FROM sims
),
ranked AS (
  SELECT item, neighbor, similarity, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor) AS rank FROM nbrs
), center AS (
  SELECT item, avg(similarity) AS mean_sim FROM ranked WHERE rank <= 4 GROUP BY item HAVING count(*) >= 4
  ORDER BY mean_sim DESC, item LIMIT 1
), fallback AS (
  SELECT item, max(similarity) AS similarity FROM (
    SELECT item, similarity FROM (SELECT * FROM nbrs ORDER BY similarity DESC, item, neighbor LIMIT 4)
    UNION ALL SELECT neighbor, similarity FROM (SELECT * FROM nbrs ORDER BY similarity DESC, item, neighbor LIMIT 4))
  GROUP BY item ORDER BY similarity DESC, item LIMIT 5
), cluster AS (
  SELECT item, 'center' AS role, mean_sim AS similarity FROM center
  UNION ALL SELECT r.neighbor, 'neighbor', r.similarity FROM ranked r JOIN center c ON c.item = r.item WHERE r.rank <= 4
  UNION ALL SELECT item, 'member', similarity FROM fallback WHERE NOT EXISTS (SELECT 1 FROM center)
)
SELECT * FROM cluster
