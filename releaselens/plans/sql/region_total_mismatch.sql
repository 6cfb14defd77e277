-- Rows whose total differs from the rounded sum of the regions by more than 0.02.
WITH r AS (
  SELECT title, console, release_date, total_sales,
         round(na_sales + jp_sales + pal_sales + other_sales, 2) AS region_sum
  FROM game_releases WHERE (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales))
)
SELECT title, console, release_date, total_sales, region_sum, round(total_sales - region_sum, 2) AS difference
FROM r WHERE abs(round(total_sales - region_sum, 2)) > 0.02
