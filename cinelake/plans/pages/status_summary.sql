-- details rows, successful fetches and the success percentage
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE scrape_status = 'success') AS BIGINT) AS successful,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE scrape_status = 'success') / count(*) END AS success_pct
FROM movie_details
