-- The ten best-rated developers among those with total sales above 10.
WITH agg AS (
  SELECT developer, round(sum(total_sales), 3) AS total_sales,
         round(sum(critic_score), 3) / NULLIF(count(critic_score), 0) AS avg_score
  FROM game_releases GROUP BY developer
), top AS (
  SELECT * FROM agg WHERE total_sales > 10
  ORDER BY avg_score DESC NULLS LAST, total_sales DESC NULLS LAST, developer ASC NULLS LAST LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC NULLS LAST, total_sales DESC NULLS LAST, developer ASC NULLS LAST) AS BIGINT) AS rank,
       developer, avg_score, total_sales
FROM top
