-- The regional sums of the 'iron comet' titles, one row per title and region.
WITH wide AS (
  SELECT title, round(sum(na_sales), 3) AS na_sales, round(sum(jp_sales), 3) AS jp_sales,
         round(sum(pal_sales), 3) AS pal_sales, round(sum(other_sales), 3) AS other_sales
  FROM game_releases
  WHERE contains(lower(title), 'iron comet')
    AND na_sales IS NOT NULL AND jp_sales IS NOT NULL AND pal_sales IS NOT NULL AND other_sales IS NOT NULL
  GROUP BY title
)
SELECT title, 'na_sales' AS region, na_sales AS sales FROM wide
UNION ALL SELECT title, 'jp_sales', jp_sales FROM wide
UNION ALL SELECT title, 'pal_sales', pal_sales FROM wide
UNION ALL SELECT title, 'other_sales', other_sales FROM wide
