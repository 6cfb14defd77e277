-- Releases (rows with a title) per publisher and year.
SELECT publisher, CAST(year(release_date) AS BIGINT) AS year, CAST(count(title) AS BIGINT) AS release_count
FROM game_releases
GROUP BY 1, 2
