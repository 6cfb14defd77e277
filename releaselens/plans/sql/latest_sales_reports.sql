-- The current figure per (title, console, lower-cased region, week): greatest reported_at, then report_id.
WITH reports AS (SELECT DISTINCT * FROM sales_reports), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
)
SELECT title, console, region, week_ending, units, report_id, reported_at FROM latest WHERE rn = 1
