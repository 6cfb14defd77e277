-- Per console, the rows each null policy admits.
SELECT console, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE na_sales IS NOT NULL AND jp_sales IS NOT NULL AND pal_sales IS NOT NULL AND other_sales IS NOT NULL) AS BIGINT) AS regions_present,
       CAST(count(*) FILTER (WHERE (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales))) AS BIGINT) AS measures_complete,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL) AS BIGINT) AS complete_12,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL AND developer IS NOT NULL AND (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales)) AND release_date IS NOT NULL AND last_update IS NOT NULL) AS BIGINT) AS complete_13
FROM game_releases GROUP BY console
