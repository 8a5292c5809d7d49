-- neighbour count and weight sum per node, a loop counted once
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
, degrees AS (SELECT node, CAST(count(*) AS BIGINT) AS degree, CAST(sum(weight) AS BIGINT) AS weighted_degree FROM (
  SELECT src AS node, weight FROM edges UNION ALL SELECT dst, weight FROM edges WHERE src <> dst) GROUP BY node)
SELECT * FROM degrees
