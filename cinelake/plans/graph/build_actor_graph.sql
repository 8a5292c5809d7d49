-- size report of the written co-actor graph
WITH counts AS (
  SELECT actor, film, count(*) AS c FROM credits
  WHERE actor IS NOT NULL AND actor <> '' AND film IS NOT NULL AND film <> ''
  GROUP BY actor, film
), raw AS (
  SELECT x.film AS src, y.film AS dst, CAST(sum(x.c * y.c) AS BIGINT) AS weight
  FROM counts x JOIN counts y ON x.actor = y.actor AND x.film < y.film
  GROUP BY 1, 2
  UNION ALL
  SELECT film, film, CAST(sum(c * (c - 1) / 2) AS BIGINT) FROM counts GROUP BY film
), edges AS (SELECT src, dst, weight FROM raw WHERE weight >= 1)
SELECT CAST(n AS BIGINT) AS nodes, CAST(m AS BIGINT) AS edges, m / (n * (n - 1) / 2.0) AS density, CAST(w AS BIGINT) AS total_weight
FROM (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)), (SELECT count(*) AS m, sum(weight) AS w FROM edges)
