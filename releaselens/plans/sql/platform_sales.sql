-- Japanese sales per console over rows filled on all 13 loaded columns.
WITH rows AS (
  SELECT * FROM game_releases
  WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL AND last_update IS NOT NULL
), agg AS (SELECT console, round(sum(jp_sales), 3) AS sales FROM rows GROUP BY console)
SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, console ASC NULLS LAST) AS BIGINT) AS rank,
       console, sales, 100.0 * sales / NULLIF(sum(coalesce(sales, 0)) OVER (), 0) AS share_pct
FROM agg
