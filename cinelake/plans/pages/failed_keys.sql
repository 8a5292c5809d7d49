-- links whose details row records a failed fetch, with that status
SELECT DISTINCT movie_link, scrape_status FROM movie_details WHERE scrape_status <> 'success'
