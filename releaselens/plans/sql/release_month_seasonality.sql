-- Releases and sales by calendar month of release.
WITH agg AS (
  SELECT CAST(month(release_date) AS INTEGER) AS month, count(*) AS releases,
         round(sum(total_sales), 3) AS total_sales, count(*) FILTER (WHERE (total_sales IS NOT NULL AND NOT isnan(total_sales))) AS sold_rows
  FROM game_releases WHERE release_date IS NOT NULL GROUP BY 1
)
SELECT month, CAST(releases AS BIGINT) AS releases, total_sales, CAST(sold_rows AS BIGINT) AS sold_rows,
       total_sales / NULLIF(sold_rows, 0) AS avg_sales,
       100.0 * releases / sum(releases) OVER () AS share_pct
FROM agg
