-- four ASCII digits at the end of the title, optionally bracketed, raw and limited to 1900..2030
WITH y AS (
  SELECT line_no, movie_name,
         TRY_CAST(NULLIF(regexp_extract(movie_name, '[(\[]?([0-9]{4})[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS BIGINT) AS year
  FROM ratings
)
SELECT line_no, movie_name, year, CASE WHEN year BETWEEN 1900 AND 2030 THEN year END AS year_checked FROM y
