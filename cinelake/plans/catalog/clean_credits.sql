-- credits with actor, film, year, rating and votes present and in range
SELECT line_no, actor, actor_id, film, year, votes, rating, film_id
FROM credits
WHERE actor IS NOT NULL AND film IS NOT NULL AND year IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
  AND rating BETWEEN 0 AND 10 AND year BETWEEN 1900 AND 2030 AND votes >= 0
