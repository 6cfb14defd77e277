-- First and last release, rows, distinct titles, sales and active years per console.
SELECT console, min(release_date) AS first_release, max(release_date) AS last_release,
       CAST(count(*) AS BIGINT) AS release_rows, CAST(count(DISTINCT title) AS BIGINT) AS titles,
       round(sum(total_sales), 3) AS total_sales,
       CAST(year(max(release_date)) - year(min(release_date)) + 1 AS INTEGER) AS active_years
FROM game_releases GROUP BY console
