-- Units and reporting titles per week and region from the current on-time figures.
WITH reports AS (SELECT DISTINCT * FROM sales_reports WHERE epoch(reported_at) < (date_diff('day', DATE '1970-01-01', week_ending) + 29) * 86400), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
)
SELECT week_ending, region, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT (title, console)) AS BIGINT) AS titles
FROM latest WHERE rn = 1 GROUP BY week_ending, region
