-- Normal forms (NFC, lower case, white space trimmed and collapsed) spelled in two or more ways.
WITH raw AS (SELECT title, count(*) AS n FROM game_releases WHERE title IS NOT NULL GROUP BY title),
normed AS (
  SELECT title, n,
         regexp_replace(regexp_replace(lower(nfc_normalize(title)), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS norm_title
  FROM raw
)
SELECT norm_title, CAST(count(*) AS BIGINT) AS variant_count, CAST(sum(n) AS BIGINT) AS row_count, list_sort(list(title)) AS variants
FROM normed GROUP BY norm_title HAVING count(*) >= 2
