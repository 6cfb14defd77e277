-- Per column of the release table: NULL, NaN and filled counts.
WITH p AS (
SELECT 'img' AS column_name, count(*) FILTER (WHERE img IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'console' AS column_name, count(*) FILTER (WHERE console IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'genre' AS column_name, count(*) FILTER (WHERE genre IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'publisher' AS column_name, count(*) FILTER (WHERE publisher IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'developer' AS column_name, count(*) FILTER (WHERE developer IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'critic_score' AS column_name, count(*) FILTER (WHERE critic_score IS NULL) AS null_count, count(*) FILTER (WHERE isnan(critic_score)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'total_sales' AS column_name, count(*) FILTER (WHERE total_sales IS NULL) AS null_count, count(*) FILTER (WHERE isnan(total_sales)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'na_sales' AS column_name, count(*) FILTER (WHERE na_sales IS NULL) AS null_count, count(*) FILTER (WHERE isnan(na_sales)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'jp_sales' AS column_name, count(*) FILTER (WHERE jp_sales IS NULL) AS null_count, count(*) FILTER (WHERE isnan(jp_sales)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'pal_sales' AS column_name, count(*) FILTER (WHERE pal_sales IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pal_sales)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'other_sales' AS column_name, count(*) FILTER (WHERE other_sales IS NULL) AS null_count, count(*) FILTER (WHERE isnan(other_sales)) AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'release_date' AS column_name, count(*) FILTER (WHERE release_date IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
UNION ALL
SELECT 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_count, 0 AS nan_count, count(*) AS row_count FROM game_releases
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(nan_count AS BIGINT) AS nan_count,
       CAST(row_count - null_count - nan_count AS BIGINT) AS filled_count, CAST(row_count AS BIGINT) AS row_count
FROM p
