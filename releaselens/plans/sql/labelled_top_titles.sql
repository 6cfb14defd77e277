-- The top-10 ranking by North American sales with display labels.
WITH per_title AS (
  SELECT title, round(sum(na_sales), 3) AS sales, min(release_date) AS release_date
  FROM game_releases GROUP BY title
), top AS (
  SELECT * FROM per_title ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST LIMIT 10
), shares AS (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST) AS BIGINT) AS rank,
         title, sales, release_date,
         100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (), 0) AS share_pct
  FROM top
)
SELECT rank, title, sales, share_pct,
       CASE WHEN isnan(sales) THEN 'NaN' ELSE CAST(CAST(round_even(sales, 0) AS BIGINT) AS VARCHAR) END || 'M' AS sales_label,
       CASE WHEN isnan(share_pct) THEN 'NaN' ELSE CAST(CAST(round_even(share_pct, 0) AS BIGINT) AS VARCHAR) END || '%' AS share_label,
       strftime(release_date, '%Y-%m-%d') AS date_label
FROM shares
