-- Ridge trend of each measure over release time per console, all usable rows fitted.
WITH rows AS (
  SELECT *, date_diff('day', DATE '1970-01-01', release_date) * 86400 AS x FROM game_releases WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL
), long AS (
  UNPIVOT rows ON critic_score, total_sales, na_sales, jp_sales, pal_sales, other_sales INTO NAME target VALUE y
), fit AS (
  SELECT console, target, count(*) AS n, avg(x) AS mx, var_pop(x) AS vx, stddev_pop(x) AS sx, avg(y) AS my,
         stddev_pop(y) AS sy, covar_pop(x, y) AS c
  FROM long GROUP BY console, target
), line AS (
  SELECT console, target, n, mx, my, CASE WHEN sx > 0 AND sy > 0 THEN c / (vx * (1 + 0.1 / sy)) ELSE 0.0 END AS slope FROM fit
)
SELECT console, target, slope, slope * 31536000 AS slope_per_year, my - slope * mx AS intercept, CAST(n AS BIGINT) AS n
FROM line WHERE n >= 2
