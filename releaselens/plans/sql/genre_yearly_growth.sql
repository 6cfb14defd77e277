-- Each genre's yearly sales beside the year before, with the change in percent.
WITH agg AS (
  SELECT genre, year(release_date) AS year, coalesce(round(sum(total_sales), 3), 0.0) AS sales, count(*) AS releases
  FROM game_releases WHERE release_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.genre, CAST(a.year AS BIGINT) AS year, a.sales, CAST(a.releases AS BIGINT) AS releases, p.sales AS prev_sales,
       100.0 * (a.sales - p.sales) / NULLIF(p.sales, 0) AS growth_pct
FROM agg a LEFT JOIN agg p ON p.genre IS NOT DISTINCT FROM a.genre AND p.year = a.year - 1
