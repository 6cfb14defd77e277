-- Reported units (current figures, in millions) beside the release table's regional sales per title, console and region.
WITH reports AS (SELECT DISTINCT * FROM sales_reports),
latest AS (
  SELECT title, console, lower(region) AS region, week_ending, units,
         row_number() OVER (PARTITION BY title, console, lower(region), week_ending ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM reports
), reported AS (
  SELECT title, console, region, sum(units) AS units FROM latest WHERE rn = 1 AND units IS NOT NULL GROUP BY 1, 2, 3
), pairs AS (
  SELECT title, console, round(sum(na_sales), 3) AS na, round(sum(jp_sales), 3) AS jp,
         round(sum(pal_sales), 3) AS pal, round(sum(other_sales), 3) AS other
  FROM game_releases WHERE title IS NOT NULL AND console IS NOT NULL GROUP BY 1, 2
), long AS (
  SELECT title, console, 'na' AS region, na AS release_sales FROM pairs
  UNION ALL SELECT title, console, 'jp', jp FROM pairs
  UNION ALL SELECT title, console, 'pal', pal FROM pairs
  UNION ALL SELECT title, console, 'other', other FROM pairs
)
SELECT l.title, l.console, l.region, l.release_sales, round(r.units / 1e6, 3) AS reported_millions,
       round(l.release_sales - round(r.units / 1e6, 3), 3) AS gap
FROM long l JOIN reported r ON r.title = l.title AND r.console = l.console AND r.region = l.region
