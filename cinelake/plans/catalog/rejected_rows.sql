WITH graded AS (
    SELECT *, trim(review_score, ' ' || chr(9) || chr(10) || chr(13)) IN ('A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-', 'D+', 'D', 'D-', 'F') AS is_grade
    FROM reviews
), tagged AS (
    SELECT 'ratings' AS source, 'range' AS other,
        user_id IS NULL OR movie_name IS NULL OR rating IS NULL OR genre IS NULL AS missing,
        coalesce(rating < 0 OR rating > 10, false) AS second
    FROM ratings
    UNION ALL
    SELECT 'reviews', 'grade',
        movie_link IS NULL OR critic_name IS NULL OR review_type IS NULL OR review_content IS NULL,
        NOT coalesce(is_grade, false)
    FROM graded
    UNION ALL
    SELECT 'movie_details', 'status', title IS NULL, scrape_status <> 'success' FROM movie_details
    UNION ALL
    SELECT 'credits', 'range',
        actor IS NULL OR film IS NULL OR year IS NULL OR rating IS NULL OR votes IS NULL,
        coalesce(rating < 0 OR rating > 10, false) OR coalesce(year < 1900 OR year > 2030, false) OR coalesce(votes < 0, false)
    FROM credits
), totals AS (
    SELECT source, other, count(*) AS total, count(*) FILTER (missing) AS missing, count(*) FILTER (second) AS second,
        count(*) FILTER (missing OR second) AS dropped
    FROM tagged GROUP BY source, other
)
SELECT source, reason, "rows", 100.0 * "rows" / total AS pct
FROM (
    SELECT source, total, unnest(['missing', other, 'any', 'kept']) AS reason,
        unnest([missing, second, dropped, total - dropped]) AS "rows"
    FROM totals
)
