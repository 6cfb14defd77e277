-- Regional unit totals of current figures per (title, console), and whether a release row exists.
WITH reports AS (SELECT DISTINCT * FROM sales_reports), latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units, report_id, reported_at,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
),
f AS (SELECT * FROM latest WHERE rn = 1),
t AS (
  SELECT title, console,
         CAST(coalesce(sum(units) FILTER (WHERE region = 'na'), 0) AS BIGINT) AS na_units,
         CAST(coalesce(sum(units) FILTER (WHERE region = 'jp'), 0) AS BIGINT) AS jp_units,
         CAST(coalesce(sum(units) FILTER (WHERE region = 'pal'), 0) AS BIGINT) AS pal_units,
         CAST(coalesce(sum(units) FILTER (WHERE region = 'other'), 0) AS BIGINT) AS other_units,
         max(week_ending) AS last_week
  FROM f GROUP BY title, console
)
SELECT t.title, t.console, na_units, jp_units, pal_units, other_units,
       na_units + jp_units + pal_units + other_units AS total_units, last_week,
       EXISTS (SELECT 1 FROM game_releases g WHERE g.title = t.title AND g.console = t.console) AS matched
FROM t
