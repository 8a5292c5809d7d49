-- synopses with no visible character become the placeholder text
SELECT movie_link, scrape_status,
       CASE WHEN regexp_matches(description, '[^\s\x{0B}\x{85}\p{Z}]') THEN description ELSE 'No description' END AS description
FROM movie_details
