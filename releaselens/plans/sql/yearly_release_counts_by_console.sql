-- Releases, distinct titles and scored releases per console and year.
SELECT console, CAST(year(release_date) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS releases,
       CAST(count(DISTINCT title) AS BIGINT) AS titles,
       CAST(count(*) FILTER (WHERE critic_score IS NOT NULL AND NOT isnan(critic_score)) AS BIGINT) AS scored
FROM game_releases WHERE release_date IS NOT NULL GROUP BY 1, 2
