-- One row per distinct release row.
SELECT DISTINCT img, title, console, genre, publisher, developer, critic_score, total_sales, na_sales, jp_sales, pal_sales, other_sales, release_date, last_update FROM game_releases
