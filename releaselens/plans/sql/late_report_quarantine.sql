-- Reports arriving at or after 00:00 UTC of week_ending + 29 days, with days late.
SELECT DISTINCT report_id, title, console, region, week_ending, units, reported_at,
       CAST(floor(epoch(reported_at) / 86400) - date_diff('day', DATE '1970-01-01', week_ending) AS INTEGER) AS lateness_days
FROM sales_reports WHERE NOT (epoch(reported_at) < (date_diff('day', DATE '1970-01-01', week_ending) + 29) * 86400)
