-- Days between consecutive releases of the same title (ordered by date, then console).
WITH r AS (
  SELECT title, console, release_date,
         lag(release_date) OVER (PARTITION BY title ORDER BY release_date, console ASC NULLS LAST) AS prev_release_date
  FROM game_releases WHERE title IS NOT NULL AND release_date IS NOT NULL
)
SELECT title, console, release_date, prev_release_date, CAST(date_diff('day', prev_release_date, release_date) AS INTEGER) AS gap_days
FROM r WHERE prev_release_date IS NOT NULL
