-- statistics of the partition "last digit of the title length"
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
, part AS (SELECT node, CAST(length(node) % 10 AS BIGINT) AS community FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges))
, tot AS (SELECT CAST(sum(weight) AS DOUBLE) AS w FROM edges)
, inside AS (
  SELECT ps.community, sum(weight) AS l FROM edges e JOIN part ps ON ps.node = e.src JOIN part pd ON pd.node = e.dst
  WHERE ps.community = pd.community GROUP BY 1)
, deg AS (
  SELECT p.community, sum(weight) AS d FROM (SELECT src AS node, weight FROM edges UNION ALL SELECT dst, weight FROM edges) x
  JOIN part p USING (node) GROUP BY 1)
, q AS (SELECT coalesce(sum(coalesce(i.l, 0) / t.w - power(d.d / (2 * t.w), 2)), 0.0) AS modularity
        FROM deg d LEFT JOIN inside i USING (community), tot t)
, sizes AS (SELECT community, count(*) AS size FROM part GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS num_communities, (SELECT modularity FROM q) AS modularity,
       CAST(max(size) AS BIGINT) AS largest_community, CAST(min(size) AS BIGINT) AS smallest_community,
       avg(size) AS average_community_size, CAST(median(size) AS DOUBLE) AS median_community_size,
       (SELECT list(CAST(size AS BIGINT) ORDER BY size DESC) FROM (SELECT size FROM sizes ORDER BY size DESC LIMIT 20)) AS community_size_distribution
FROM sizes
