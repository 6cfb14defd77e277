-- Top 30 developers by total sales, with their mean critic score.
WITH agg AS (
  SELECT developer, round(sum(total_sales), 3) AS total_sales,
         round(sum(critic_score), 3) / NULLIF(count(critic_score), 0) AS avg_score
  FROM game_releases GROUP BY developer
), top AS (SELECT * FROM agg ORDER BY total_sales DESC NULLS LAST, developer ASC NULLS LAST LIMIT 30)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, developer ASC NULLS LAST) AS BIGINT) AS rank,
       developer, total_sales, avg_score
FROM top
