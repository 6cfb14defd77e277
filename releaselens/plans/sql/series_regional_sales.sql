-- Regional sums per title containing 'iron comet' (literal, any case), rows with all four regions.
SELECT title, round(sum(na_sales), 3) AS na_sales, round(sum(jp_sales), 3) AS jp_sales,
       round(sum(pal_sales), 3) AS pal_sales, round(sum(other_sales), 3) AS other_sales
FROM game_releases
WHERE contains(lower(title), 'iron comet')
  AND na_sales IS NOT NULL AND jp_sales IS NOT NULL AND pal_sales IS NOT NULL AND other_sales IS NOT NULL
GROUP BY title
