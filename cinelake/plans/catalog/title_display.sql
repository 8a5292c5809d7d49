-- display title: year and punctuated alternate titles removed, a trailing article moved to the front
WITH base AS (
  SELECT movie_name,
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(movie_name, '[\s\x{0B}\x{85}\p{Z}]*[(\[]?[0-9]{4}[)\]]?[\s\x{0B}\x{85}\p{Z}]*$', ''),
               '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
             '[\s\x{0B}\x{85}\p{Z}]*\([^)]*[^\p{L}\p{M}\p{Nd}_\s\x{0B}\x{85}\p{Z})][^)]*\)', '', 'g'),
           '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS rest
  FROM (SELECT DISTINCT movie_name FROM ratings WHERE movie_name IS NOT NULL)
), art AS (
  SELECT movie_name, rest,
         regexp_extract(rest, '(?i),[\s\x{0B}\x{85}\p{Z}]*(the|a|an|le|la|les|l''|der|die|das|il|lo|i|gli|el|los|las|de|het|o|os|as|det|den)[\s\x{0B}\x{85}\p{Z}]*$', 1) AS article,
         regexp_replace(
           regexp_replace(rest, '(?i),[\s\x{0B}\x{85}\p{Z}]*(the|a|an|le|la|les|l''|der|die|das|il|lo|i|gli|el|los|las|de|het|o|os|as|det|den)[\s\x{0B}\x{85}\p{Z}]*$', ''),
           '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS main
  FROM base
)
SELECT movie_name,
       regexp_replace(
         CASE WHEN article = '' THEN rest
              WHEN lower(article) = 'l''' THEN 'l'' ' || main
              ELSE upper(substr(article, 1, 1)) || lower(substr(article, 2)) || ' ' || main END,
         '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS display_title
FROM art
