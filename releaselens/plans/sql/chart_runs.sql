-- Runs of reported weeks per (title, console), split by gaps over 28 days.
WITH reports AS (SELECT DISTINCT * FROM sales_reports), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
),
weekly AS (
  SELECT title, console, week_ending, sum(units) AS units FROM latest
  WHERE rn = 1 AND units > 0 GROUP BY title, console, week_ending
), flagged AS (
  SELECT *, CASE WHEN lag(week_ending) OVER w IS NULL OR date_diff('day', lag(week_ending) OVER w, week_ending) > 28
                 THEN 1 ELSE 0 END AS new_run
  FROM weekly WINDOW w AS (PARTITION BY title, console ORDER BY week_ending)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY title, console ORDER BY week_ending ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT title, console, min(week_ending) AS run_start, max(week_ending) AS run_end, CAST(count(*) AS BIGINT) AS weeks,
       CAST(sum(units) AS BIGINT) AS units
FROM runs GROUP BY title, console, run
