-- up to ten films per stand-in cluster in seeded order
SELECT cluster, movie_link FROM (
  SELECT CAST(list_position(list_slice(embedding, 1, 19), list_max(list_slice(embedding, 1, 19))) - 1 AS BIGINT) AS cluster, movie_link,
         row_number() OVER (PARTITION BY CAST(list_position(list_slice(embedding, 1, 19), list_max(list_slice(embedding, 1, 19))) - 1 AS BIGINT) ORDER BY md5('42:' || movie_link), movie_link) AS pos
  FROM movie_vectors WHERE embedding IS NOT NULL
) WHERE pos <= 10
