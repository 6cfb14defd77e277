-- The top 30 publishers by total sales and the top 30 by number of releases.
WITH agg AS (
  SELECT publisher, round(sum(total_sales), 3) AS total_sales, count(title) AS release_count,
         round(sum(critic_score), 3) / NULLIF(count(critic_score), 0) AS avg_score
  FROM game_releases GROUP BY publisher
), by_sales AS (
  SELECT 'sales' AS ranked_by,
         row_number() OVER (ORDER BY total_sales DESC NULLS LAST, publisher ASC NULLS LAST) AS rank, *
  FROM agg
), by_count AS (
  SELECT 'count' AS ranked_by,
         row_number() OVER (ORDER BY release_count DESC NULLS LAST, publisher ASC NULLS LAST) AS rank, *
  FROM agg
)
SELECT ranked_by, CAST(rank AS BIGINT) AS rank, publisher, total_sales, CAST(release_count AS BIGINT) AS release_count, avg_score
FROM (SELECT * FROM by_sales UNION ALL SELECT * FROM by_count) WHERE rank <= 30
