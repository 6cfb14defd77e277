-- Other-region sales per genre over all rows, ranked, with shares of the total.
WITH agg AS (SELECT genre, round(sum(other_sales), 3) AS sales FROM game_releases GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, genre ASC NULLS LAST) AS BIGINT) AS rank,
       genre, sales, 100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (), 0) AS share_pct
FROM agg
