-- Sales and releases per release year with running totals.
WITH agg AS (
  SELECT year(release_date) AS year, coalesce(round(sum(total_sales), 3), 0.0) AS sales, count(*) AS releases
  FROM game_releases WHERE release_date IS NOT NULL GROUP BY 1
)
SELECT CAST(year AS BIGINT) AS year, sales,
       sum(sales) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales,
       CAST(releases AS BIGINT) AS releases,
       CAST(sum(releases) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_releases
FROM agg
