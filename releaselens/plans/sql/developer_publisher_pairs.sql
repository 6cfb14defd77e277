-- Developer and publisher pairings for developers with several publishers.
WITH agg AS (
  SELECT developer, publisher, count(*) AS release_rows, count(DISTINCT title) AS titles,
         round(sum(total_sales), 3) AS total_sales, year(min(release_date)) AS first_year, year(max(release_date)) AS last_year
  FROM game_releases WHERE developer IS NOT NULL AND publisher IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, count(*) OVER (PARTITION BY developer) AS publisher_count FROM agg)
SELECT developer, publisher, CAST(release_rows AS BIGINT) AS release_rows, CAST(titles AS BIGINT) AS titles, total_sales,
       CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year, CAST(publisher_count AS BIGINT) AS publisher_count
FROM t WHERE publisher_count >= 2
