-- Top 10 titles of every sales column, without a period.
WITH per_title AS (
  SELECT title, min(release_date) AS release_date,
         round(sum(total_sales), 3) AS total_sales, round(sum(na_sales), 3) AS na_sales,
         round(sum(jp_sales), 3) AS jp_sales, round(sum(pal_sales), 3) AS pal_sales,
         round(sum(other_sales), 3) AS other_sales
  FROM game_releases GROUP BY title
), long AS (
  SELECT title, release_date, 'total_sales' AS measure, total_sales AS sales FROM per_title
  UNION ALL SELECT title, release_date, 'na_sales', na_sales FROM per_title
  UNION ALL SELECT title, release_date, 'jp_sales', jp_sales FROM per_title
  UNION ALL SELECT title, release_date, 'pal_sales', pal_sales FROM per_title
  UNION ALL SELECT title, release_date, 'other_sales', other_sales FROM per_title
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY measure ORDER BY sales DESC NULLS LAST, title ASC NULLS LAST) AS BIGINT) AS rank
  FROM long
), top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT measure, rank, title, sales, release_date,
       100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (PARTITION BY measure), 0) AS share_pct
FROM top
