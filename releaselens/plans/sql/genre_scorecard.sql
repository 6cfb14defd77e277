-- Genres by exact median critic score, then total sales.
WITH agg AS (
  SELECT genre, round(median(critic_score), 3) AS median_score, round(sum(total_sales), 3) AS total_sales
  FROM game_releases GROUP BY genre
)
SELECT CAST(row_number() OVER (ORDER BY median_score DESC NULLS LAST, total_sales DESC NULLS LAST, genre ASC NULLS LAST) AS BIGINT) AS rank,
       genre, median_score, total_sales
FROM agg
