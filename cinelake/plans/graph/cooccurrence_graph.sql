-- films linked by shared actors, weight = sum over actors of c(a, f) * c(a, g); loops c (c - 1) / 2
WITH counts AS (
  SELECT actor, film, count(*) AS c FROM credits
  WHERE actor IS NOT NULL AND actor <> '' AND film IS NOT NULL AND film <> ''
  GROUP BY actor, film
), edges AS (
  SELECT x.film AS src, y.film AS dst, CAST(sum(x.c * y.c) AS BIGINT) AS weight
  FROM counts x JOIN counts y ON x.actor = y.actor AND x.film < y.film
  GROUP BY 1, 2
  UNION ALL
  SELECT film, film, CAST(sum(c * (c - 1) / 2) AS BIGINT) FROM counts GROUP BY film
)
SELECT src, dst, weight FROM edges WHERE weight >= 1
