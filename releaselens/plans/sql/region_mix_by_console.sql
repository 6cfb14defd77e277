-- Each console's regional sums over rows with four usable regions, and each region's share.
WITH agg AS (
  SELECT console, round(sum(na_sales), 3) AS na_sales, round(sum(jp_sales), 3) AS jp_sales,
         round(sum(pal_sales), 3) AS pal_sales, round(sum(other_sales), 3) AS other_sales
  FROM game_releases WHERE (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) GROUP BY console
)
SELECT console, na_sales, jp_sales, pal_sales, other_sales,
       100.0 * na_sales / NULLIF(na_sales + jp_sales + pal_sales + other_sales, 0) AS na_pct,
       100.0 * jp_sales / NULLIF(na_sales + jp_sales + pal_sales + other_sales, 0) AS jp_pct,
       100.0 * pal_sales / NULLIF(na_sales + jp_sales + pal_sales + other_sales, 0) AS pal_pct,
       100.0 * other_sales / NULLIF(na_sales + jp_sales + pal_sales + other_sales, 0) AS other_pct
FROM agg
