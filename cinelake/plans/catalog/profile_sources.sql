-- whole-table profile of every source column: counts, nulls, moments and interpolated quartiles
SELECT * FROM (
  SELECT 'ratings', 'user_id', CAST(count(*) AS BIGINT), CAST(count(user_id) AS BIGINT), CAST(count(*) - count(user_id) AS BIGINT), avg(user_id), stddev_samp(user_id), CAST(min(user_id) AS DOUBLE), quantile_cont(user_id, 0.25), quantile_cont(user_id, 0.5), quantile_cont(user_id, 0.75), CAST(max(user_id) AS DOUBLE) FROM ratings
  UNION ALL SELECT 'ratings', 'movie_name', CAST(count(*) AS BIGINT), CAST(count(movie_name) AS BIGINT), CAST(count(*) - count(movie_name) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ratings
  UNION ALL SELECT 'ratings', 'rating', CAST(count(*) AS BIGINT), CAST(count(rating) AS BIGINT), CAST(count(*) - count(rating) AS BIGINT), avg(rating), stddev_samp(rating), CAST(min(rating) AS DOUBLE), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), CAST(max(rating) AS DOUBLE) FROM ratings
  UNION ALL SELECT 'ratings', 'genre', CAST(count(*) AS BIGINT), CAST(count(genre) AS BIGINT), CAST(count(*) - count(genre) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ratings
  UNION ALL SELECT 'ratings', 'line_no', CAST(count(*) AS BIGINT), CAST(count(line_no) AS BIGINT), CAST(count(*) - count(line_no) AS BIGINT), avg(line_no), stddev_samp(line_no), CAST(min(line_no) AS DOUBLE), quantile_cont(line_no, 0.25), quantile_cont(line_no, 0.5), quantile_cont(line_no, 0.75), CAST(max(line_no) AS DOUBLE) FROM ratings
  UNION ALL SELECT 'reviews', 'movie_link', CAST(count(*) AS BIGINT), CAST(count(movie_link) AS BIGINT), CAST(count(*) - count(movie_link) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'critic_name', CAST(count(*) AS BIGINT), CAST(count(critic_name) AS BIGINT), CAST(count(*) - count(critic_name) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'top_critic', CAST(count(*) AS BIGINT), CAST(count(top_critic) AS BIGINT), CAST(count(*) - count(top_critic) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'publisher_name', CAST(count(*) AS BIGINT), CAST(count(publisher_name) AS BIGINT), CAST(count(*) - count(publisher_name) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'review_type', CAST(count(*) AS BIGINT), CAST(count(review_type) AS BIGINT), CAST(count(*) - count(review_type) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'review_score', CAST(count(*) AS BIGINT), CAST(count(review_score) AS BIGINT), CAST(count(*) - count(review_score) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'review_date', CAST(count(*) AS BIGINT), CAST(count(review_date) AS BIGINT), CAST(count(*) - count(review_date) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'review_content', CAST(count(*) AS BIGINT), CAST(count(review_content) AS BIGINT), CAST(count(*) - count(review_content) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM reviews
  UNION ALL SELECT 'reviews', 'line_no', CAST(count(*) AS BIGINT), CAST(count(line_no) AS BIGINT), CAST(count(*) - count(line_no) AS BIGINT), avg(line_no), stddev_samp(line_no), CAST(min(line_no) AS DOUBLE), quantile_cont(line_no, 0.25), quantile_cont(line_no, 0.5), quantile_cont(line_no, 0.75), CAST(max(line_no) AS DOUBLE) FROM reviews
  UNION ALL SELECT 'movie_details', 'movie_link', CAST(count(*) AS BIGINT), CAST(count(movie_link) AS BIGINT), CAST(count(*) - count(movie_link) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM movie_details
  UNION ALL SELECT 'movie_details', 'title', CAST(count(*) AS BIGINT), CAST(count(title) AS BIGINT), CAST(count(*) - count(title) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM movie_details
  UNION ALL SELECT 'movie_details', 'description', CAST(count(*) AS BIGINT), CAST(count(description) AS BIGINT), CAST(count(*) - count(description) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM movie_details
  UNION ALL SELECT 'movie_details', 'release_year', CAST(count(*) AS BIGINT), CAST(count(release_year) AS BIGINT), CAST(count(*) - count(release_year) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM movie_details
  UNION ALL SELECT 'movie_details', 'scrape_status', CAST(count(*) AS BIGINT), CAST(count(scrape_status) AS BIGINT), CAST(count(*) - count(scrape_status) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM movie_details
  UNION ALL SELECT 'credits', 'actor', CAST(count(*) AS BIGINT), CAST(count(actor) AS BIGINT), CAST(count(*) - count(actor) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'actor_id', CAST(count(*) AS BIGINT), CAST(count(actor_id) AS BIGINT), CAST(count(*) - count(actor_id) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'film', CAST(count(*) AS BIGINT), CAST(count(film) AS BIGINT), CAST(count(*) - count(film) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'year', CAST(count(*) AS BIGINT), CAST(count(year) AS BIGINT), CAST(count(*) - count(year) AS BIGINT), avg(year), stddev_samp(year), CAST(min(year) AS DOUBLE), quantile_cont(year, 0.25), quantile_cont(year, 0.5), quantile_cont(year, 0.75), CAST(max(year) AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'votes', CAST(count(*) AS BIGINT), CAST(count(votes) AS BIGINT), CAST(count(*) - count(votes) AS BIGINT), avg(votes), stddev_samp(votes), CAST(min(votes) AS DOUBLE), quantile_cont(votes, 0.25), quantile_cont(votes, 0.5), quantile_cont(votes, 0.75), CAST(max(votes) AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'rating', CAST(count(*) AS BIGINT), CAST(count(rating) AS BIGINT), CAST(count(*) - count(rating) AS BIGINT), avg(rating), stddev_samp(rating), CAST(min(rating) AS DOUBLE), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), CAST(max(rating) AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'film_id', CAST(count(*) AS BIGINT), CAST(count(film_id) AS BIGINT), CAST(count(*) - count(film_id) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM credits
  UNION ALL SELECT 'credits', 'line_no', CAST(count(*) AS BIGINT), CAST(count(line_no) AS BIGINT), CAST(count(*) - count(line_no) AS BIGINT), avg(line_no), stddev_samp(line_no), CAST(min(line_no) AS DOUBLE), quantile_cont(line_no, 0.25), quantile_cont(line_no, 0.5), quantile_cont(line_no, 0.75), CAST(max(line_no) AS DOUBLE) FROM credits
) AS p(table_name, column_name, rows, count, nulls, mean, std, min, q25, q50, q75, max)
