-- Each publisher's share of every console's sales, over rows with a total.
WITH agg AS (
  SELECT console, publisher, round(sum(total_sales), 3) AS sales FROM game_releases
  WHERE total_sales IS NOT NULL AND NOT isnan(total_sales) GROUP BY 1, 2
)
SELECT console, publisher, sales, 100.0 * sales / NULLIF(sum(sales) OVER (PARTITION BY console), 0) AS share_pct FROM agg
