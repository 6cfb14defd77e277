-- Ridge trend of each measure of 'iron comet', holdout RMSE, value 365 days after the latest release.
WITH rows AS (
  SELECT *, date_diff('day', DATE '1970-01-01', release_date) * 86400 AS x,
         substr(md5(concat_ws('|', '-42', title, console, strftime(release_date, '%Y-%m-%d'))), 1, 4) < 'cccd' AS is_train
  FROM game_releases WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL AND lower(title) LIKE '%iron comet%'
), info AS (
  SELECT count(*) AS n_rows, count(*) FILTER (WHERE is_train) AS n_train,
         count(*) FILTER (WHERE NOT is_train) AS n_test, max(release_date) + 365 AS next_release_date
  FROM rows 
), long AS (
  UNPIVOT rows ON critic_score, total_sales, na_sales, jp_sales, pal_sales, other_sales INTO NAME target VALUE y
), fit AS (
  SELECT target, avg(x) AS mx, var_pop(x) AS vx, stddev_pop(x) AS sx, avg(y) AS my, stddev_pop(y) AS sy,
         covar_pop(x, y) AS c
  FROM long WHERE is_train GROUP BY target
), line AS (
  SELECT target, mx, my, CASE WHEN sx > 0 AND sy > 0 THEN c / (vx * (1 + 0.1 / sy)) ELSE 0.0 END AS slope FROM fit
), err AS (
  SELECT target, sqrt(avg(pow(y - (my + slope * (x - mx)), 2))) AS rmse
  FROM long JOIN line USING (target) WHERE NOT is_train GROUP BY target
)
SELECT line.target, info.next_release_date,
       my + slope * (date_diff('day', DATE '1970-01-01', info.next_release_date) * 86400 - mx) AS prediction,
       err.rmse, CAST(n_train AS BIGINT) AS n_train, CAST(n_test AS BIGINT) AS n_test
FROM line JOIN info ON TRUE LEFT JOIN err USING (target)
WHERE n_rows >= 2 AND n_train >= 1
