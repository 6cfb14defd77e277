-- Titles on at least three consoles, with the consoles, first release and summed sales.
SELECT title, CAST(count(DISTINCT console) AS BIGINT) AS consoles, list_sort(list(DISTINCT console)) AS console_list,
       min(release_date) AS first_release, round(sum(total_sales), 3) AS total_sales
FROM game_releases WHERE title IS NOT NULL AND console IS NOT NULL
GROUP BY title HAVING count(DISTINCT console) >= 3
