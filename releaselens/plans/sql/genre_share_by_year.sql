-- Each genre's share of its release year's summed total sales.
WITH agg AS (
  SELECT year(release_date) AS year, genre, round(sum(total_sales), 3) AS sales
  FROM game_releases WHERE release_date IS NOT NULL AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) GROUP BY 1, 2
)
SELECT CAST(year AS BIGINT) AS year, genre, sales,
       100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (PARTITION BY year), 0) AS share_pct
FROM agg
