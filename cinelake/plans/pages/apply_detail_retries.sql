-- details rows with every retried link replaced whole by its latest retry
WITH latest AS (
  SELECT movie_link, arg_max_null(title, attempt) AS title, arg_max_null(description, attempt) AS description,
         arg_max_null(release_year, attempt) AS release_year, arg_max_null(scrape_status, attempt) AS scrape_status
  FROM detail_retries GROUP BY movie_link
)
SELECT d.movie_link,
       CASE WHEN l.movie_link IS NOT NULL THEN l.title ELSE d.title END AS title,
       CASE WHEN l.movie_link IS NOT NULL THEN l.description ELSE d.description END AS description,
       CASE WHEN l.movie_link IS NOT NULL THEN l.release_year ELSE d.release_year END AS release_year,
       CASE WHEN l.movie_link IS NOT NULL THEN l.scrape_status ELSE d.scrape_status END AS scrape_status
FROM movie_details d LEFT JOIN latest l ON l.movie_link = d.movie_link
