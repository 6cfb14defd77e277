-- Per release year, each region's summed sales and share of the year's four sums.
WITH agg AS (
  SELECT year(release_date) AS year, round(sum(na_sales), 3) AS na_sales, round(sum(jp_sales), 3) AS jp_sales,
         round(sum(pal_sales), 3) AS pal_sales, round(sum(other_sales), 3) AS other_sales
  FROM game_releases WHERE release_date IS NOT NULL AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) GROUP BY 1
), long AS (
  SELECT year, 'na_sales' AS region, na_sales AS sales, na_sales + jp_sales + pal_sales + other_sales AS t FROM agg
  UNION ALL SELECT year, 'jp_sales', jp_sales, na_sales + jp_sales + pal_sales + other_sales FROM agg
  UNION ALL SELECT year, 'pal_sales', pal_sales, na_sales + jp_sales + pal_sales + other_sales FROM agg
  UNION ALL SELECT year, 'other_sales', other_sales, na_sales + jp_sales + pal_sales + other_sales FROM agg
)
SELECT CAST(year AS BIGINT) AS year, region, sales, 100.0 * sales / NULLIF(t, 0) AS share_pct FROM long
