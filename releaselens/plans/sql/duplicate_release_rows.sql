-- Rows occurring at least twice, with their number of copies.
SELECT img, title, console, genre, publisher, developer, critic_score, total_sales, na_sales, jp_sales, pal_sales, other_sales, release_date, last_update, CAST(count(*) AS BIGINT) AS copies
FROM game_releases GROUP BY ALL HAVING count(*) >= 2
