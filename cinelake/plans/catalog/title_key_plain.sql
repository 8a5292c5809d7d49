-- plain join key of each distinct credits film and details title
SELECT title,
       regexp_replace(
         regexp_replace(lower(regexp_replace(title, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', '')),
                        '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
         '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS title_key
FROM (SELECT film AS title FROM credits UNION SELECT title FROM movie_details) t
WHERE title IS NOT NULL
