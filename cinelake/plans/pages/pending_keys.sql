-- review links with no details row of any status
SELECT DISTINCT movie_link FROM reviews r
WHERE movie_link IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.movie_link = r.movie_link)
