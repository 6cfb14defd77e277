-- Per console, rows whose last update is missing or more than 365 days before the newest update.
WITH newest AS (SELECT max(last_update) AS d FROM game_releases)
SELECT console, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE last_update IS NULL OR newest.d IS NULL OR date_diff('day', last_update, newest.d) > 365) AS BIGINT) AS stale_rows,
       100.0 * count(*) FILTER (WHERE last_update IS NULL OR newest.d IS NULL OR date_diff('day', last_update, newest.d) > 365) / count(*) AS stale_pct
FROM game_releases CROSS JOIN newest GROUP BY console
