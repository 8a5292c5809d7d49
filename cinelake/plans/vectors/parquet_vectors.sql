-- the vectors table as stored
SELECT movie_link, embedding FROM movie_vectors
