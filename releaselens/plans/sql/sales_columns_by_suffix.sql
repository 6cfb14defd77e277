-- The title and the sales columns of every row.
SELECT title, total_sales, na_sales, jp_sales, pal_sales, other_sales FROM game_releases
