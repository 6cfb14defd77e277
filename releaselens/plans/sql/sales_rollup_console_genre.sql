-- Sales and rows per console and genre, per console, and overall.
SELECT CASE grouping(console, genre) WHEN 0 THEN 'console_genre' WHEN 1 THEN 'console' ELSE 'all' END AS level,
       console, genre, round(sum(total_sales), 3) AS total_sales, CAST(count(*) AS BIGINT) AS release_rows
FROM game_releases GROUP BY ROLLUP (console, genre)
