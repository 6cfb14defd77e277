-- Units per region over four-week windows ending on each Saturday, current on-time figures.
WITH reports AS (SELECT DISTINCT * FROM sales_reports WHERE epoch(reported_at) < (date_diff('day', DATE '1970-01-01', week_ending) + 29) * 86400), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
),
kept AS (SELECT region, week_ending, units FROM latest WHERE rn = 1 AND units IS NOT NULL),
spread AS (SELECT region, week_ending, units, week_ending + s.shift AS window_end
           FROM kept CROSS JOIN (VALUES (0), (7), (14), (21)) AS s(shift))
SELECT region, CAST(window_end AS DATE) AS window_end, CAST(sum(units) AS BIGINT) AS units_4w,
       CAST(count(DISTINCT week_ending) AS BIGINT) AS weeks_with_data
FROM spread GROUP BY region, window_end
