-- Per genre, Pearson r of critic score with each sales column over rows with six usable measures.
WITH m AS (SELECT * FROM game_releases WHERE (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)))
SELECT genre, 'total_sales' AS measure, covar_pop(critic_score, total_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(total_sales), 0) AS r, count(*) AS n FROM m GROUP BY genre
UNION ALL
SELECT genre, 'na_sales' AS measure, covar_pop(critic_score, na_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(na_sales), 0) AS r, count(*) AS n FROM m GROUP BY genre
UNION ALL
SELECT genre, 'jp_sales' AS measure, covar_pop(critic_score, jp_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(jp_sales), 0) AS r, count(*) AS n FROM m GROUP BY genre
UNION ALL
SELECT genre, 'pal_sales' AS measure, covar_pop(critic_score, pal_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(pal_sales), 0) AS r, count(*) AS n FROM m GROUP BY genre
UNION ALL
SELECT genre, 'other_sales' AS measure, covar_pop(critic_score, other_sales) / NULLIF(stddev_pop(critic_score) * stddev_pop(other_sales), 0) AS r, count(*) AS n FROM m GROUP BY genre
