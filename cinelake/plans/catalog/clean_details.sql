-- successful scrapes with link and title; year text validated; synopsis white space squeezed
SELECT movie_link, title,
       regexp_replace(regexp_replace(description, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
                      '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS description,
       CASE WHEN regexp_full_match(release_year, '[0-9]{4}') AND CAST(release_year AS BIGINT) BETWEEN 1900 AND 2030
            THEN release_year END AS release_year
FROM movie_details
WHERE scrape_status = 'success' AND movie_link IS NOT NULL AND title IS NOT NULL
