-- Each publisher's three best-selling titles by summed total sales.
WITH agg AS (
  SELECT publisher, title, round(sum(total_sales), 3) AS sales FROM game_releases
  WHERE publisher IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST) AS rank
  FROM agg WHERE sales IS NOT NULL
)
SELECT publisher, CAST(rank AS BIGINT) AS rank, title, sales FROM ranked WHERE rank <= 3
