-- Per console, the 'iron comet' releases (LIKE match): counts, dates, sales, mean score, forecastable rows.
SELECT console, CAST(count(*) AS BIGINT) AS releases, CAST(count(DISTINCT title) AS BIGINT) AS titles,
       min(release_date) AS first_release, max(release_date) AS last_release,
       round(sum(total_sales), 3) AS total_sales,
       round(sum(critic_score), 3) / NULLIF(count(critic_score), 0) AS avg_score,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL) AS BIGINT) AS forecastable
FROM game_releases WHERE lower(title) LIKE '%iron comet%' GROUP BY console
