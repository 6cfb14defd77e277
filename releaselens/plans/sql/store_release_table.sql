-- The release rows without the cover link, with their release year.
SELECT title, console, genre, publisher, developer, critic_score, total_sales, na_sales, jp_sales, pal_sales,
       other_sales, release_date, last_update, CAST(year(release_date) AS INTEGER) AS release_year
FROM game_releases
