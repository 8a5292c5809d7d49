-- the details table as written; empty text reads back as null
SELECT nullif(movie_link, '') AS movie_link, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(release_year, '') AS release_year, nullif(scrape_status, '') AS scrape_status
FROM movie_details
