-- Top 10 titles by summed North American sales, with shares of the ten shown.
WITH per_title AS (
  SELECT title, round(sum(na_sales), 3) AS sales, min(release_date) AS release_date
  FROM game_releases GROUP BY title
), top AS (
  SELECT * FROM per_title ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST) AS BIGINT) AS rank,
       title, sales, release_date,
       100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (), 0) AS share_pct
FROM top
