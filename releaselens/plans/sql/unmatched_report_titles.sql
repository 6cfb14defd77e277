-- Reported (title, console) pairs with no release row, compared exactly.
WITH reports AS (SELECT DISTINCT * FROM sales_reports),
missing AS (
  SELECT * FROM reports r
  WHERE NOT EXISTS (SELECT 1 FROM game_releases g WHERE g.title = r.title AND g.console = r.console)
)
SELECT title, console, CAST(count(*) AS BIGINT) AS reports, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       min(week_ending) AS first_week, max(week_ending) AS last_week
FROM missing GROUP BY title, console
