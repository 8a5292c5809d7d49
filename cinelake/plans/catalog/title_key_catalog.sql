-- catalog join key of each distinct rating title
SELECT movie_name,
       regexp_replace(
         regexp_replace(
           lower(regexp_replace(
             regexp_replace(
               regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''),
               '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'),
             '(?i)^(.*),[\s\x{0B}\x{85}\p{Z}]*(The|A|An)$', '\2 \1')),
           '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
         '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS title_key
FROM (SELECT DISTINCT movie_name FROM ratings WHERE movie_name IS NOT NULL)
