-- The md5-based 80/20 split flag of every row, seed '-42'.
SELECT title, console, release_date,
       substr(md5(concat_ws('|', '-42', title, console, strftime(release_date, '%Y-%m-%d'))), 1, 4) < 'cccd' AS is_train
FROM game_releases
