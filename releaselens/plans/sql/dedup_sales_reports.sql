-- One row per distinct report_id, values unchanged.
SELECT DISTINCT report_id, title, console, region, week_ending, units, reported_at FROM sales_reports
