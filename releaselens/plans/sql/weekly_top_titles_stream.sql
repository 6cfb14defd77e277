-- The ten best-selling (title, console) pairs of each week, current on-time figures.
WITH reports AS (SELECT DISTINCT * FROM sales_reports WHERE epoch(reported_at) < (date_diff('day', DATE '1970-01-01', week_ending) + 29) * 86400), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
),
pairs AS (
  SELECT week_ending, title, console, sum(units) AS units FROM latest
  WHERE rn = 1 AND units IS NOT NULL GROUP BY week_ending, title, console
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_ending ORDER BY units DESC, title ASC, console ASC) AS rank FROM pairs
)
SELECT week_ending, CAST(rank AS BIGINT) AS rank, title, console, CAST(units AS BIGINT) AS units FROM ranked WHERE rank <= 10
