-- The 6 x 6 Pearson matrix of the measures over rows with six usable measures.
WITH m AS (SELECT * FROM game_releases WHERE (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)))
SELECT 'critic_score' AS x, 'critic_score' AS y, CAST(CASE WHEN stddev_pop(critic_score) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'critic_score' AS x, 'total_sales' AS y, CAST(covar_pop(critic_score, total_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(total_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'critic_score' AS x, 'na_sales' AS y, CAST(covar_pop(critic_score, na_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(na_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'critic_score' AS x, 'jp_sales' AS y, CAST(covar_pop(critic_score, jp_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'critic_score' AS x, 'pal_sales' AS y, CAST(covar_pop(critic_score, pal_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'critic_score' AS x, 'other_sales' AS y, CAST(covar_pop(critic_score, other_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'critic_score' AS y, CAST(covar_pop(critic_score, total_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(total_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'total_sales' AS y, CAST(CASE WHEN stddev_pop(total_sales) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'na_sales' AS y, CAST(covar_pop(total_sales, na_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(na_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'jp_sales' AS y, CAST(covar_pop(total_sales, jp_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'pal_sales' AS y, CAST(covar_pop(total_sales, pal_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'total_sales' AS x, 'other_sales' AS y, CAST(covar_pop(total_sales, other_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'critic_score' AS y, CAST(covar_pop(critic_score, na_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(na_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'total_sales' AS y, CAST(covar_pop(total_sales, na_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(na_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'na_sales' AS y, CAST(CASE WHEN stddev_pop(na_sales) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'jp_sales' AS y, CAST(covar_pop(na_sales, jp_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'pal_sales' AS y, CAST(covar_pop(na_sales, pal_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'na_sales' AS x, 'other_sales' AS y, CAST(covar_pop(na_sales, other_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'critic_score' AS y, CAST(covar_pop(critic_score, jp_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'total_sales' AS y, CAST(covar_pop(total_sales, jp_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'na_sales' AS y, CAST(covar_pop(na_sales, jp_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(jp_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'jp_sales' AS y, CAST(CASE WHEN stddev_pop(jp_sales) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'pal_sales' AS y, CAST(covar_pop(jp_sales, pal_sales) / NULLIF(stddev_pop(jp_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'jp_sales' AS x, 'other_sales' AS y, CAST(covar_pop(jp_sales, other_sales) / NULLIF(stddev_pop(jp_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'critic_score' AS y, CAST(covar_pop(critic_score, pal_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'total_sales' AS y, CAST(covar_pop(total_sales, pal_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'na_sales' AS y, CAST(covar_pop(na_sales, pal_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'jp_sales' AS y, CAST(covar_pop(jp_sales, pal_sales) / NULLIF(stddev_pop(jp_sales) * stddev_pop(pal_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'pal_sales' AS y, CAST(CASE WHEN stddev_pop(pal_sales) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'pal_sales' AS x, 'other_sales' AS y, CAST(covar_pop(pal_sales, other_sales) / NULLIF(stddev_pop(pal_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'critic_score' AS y, CAST(covar_pop(critic_score, other_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'total_sales' AS y, CAST(covar_pop(total_sales, other_sales) / NULLIF(stddev_pop(total_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'na_sales' AS y, CAST(covar_pop(na_sales, other_sales) / NULLIF(stddev_pop(na_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'jp_sales' AS y, CAST(covar_pop(jp_sales, other_sales) / NULLIF(stddev_pop(jp_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'pal_sales' AS y, CAST(covar_pop(pal_sales, other_sales) / NULLIF(stddev_pop(pal_sales) * stddev_pop(other_sales), 0) AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'other_sales' AS x, 'other_sales' AS y, CAST(CASE WHEN stddev_pop(other_sales) > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
