-- Year, epoch seconds and the date 365 days on, per dated release.
SELECT title, console, release_date, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(date_diff('day', DATE '1970-01-01', release_date) * 86400 AS BIGINT) AS epoch_seconds,
       release_date + 365 AS next_release_date
FROM game_releases WHERE release_date IS NOT NULL
