-- Top 5 titles of each release year by that year's summed total sales.
WITH agg AS (
  SELECT year(release_date) AS year, title, round(sum(total_sales), 3) AS sales
  FROM game_releases WHERE release_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST) AS rank
  FROM agg WHERE sales IS NOT NULL
)
SELECT CAST(year AS BIGINT) AS year, CAST(rank AS BIGINT) AS rank, title, sales FROM ranked WHERE rank <= 5
