-- Top 30 publishers by total sales, with release count and mean score.
WITH agg AS (
  SELECT publisher, round(sum(total_sales), 3) AS total_sales, count(title) AS release_count,
         round(sum(critic_score), 3) / NULLIF(count(critic_score), 0) AS avg_score
  FROM game_releases GROUP BY publisher
), top AS (SELECT * FROM agg ORDER BY total_sales DESC NULLS LAST, publisher ASC NULLS LAST LIMIT 30)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, publisher ASC NULLS LAST) AS BIGINT) AS rank,
       publisher, total_sales, CAST(release_count AS BIGINT) AS release_count, avg_score
FROM top
