-- Share of each publisher's releases per genre, publishers with at least 20 rows.
WITH agg AS (SELECT publisher, genre, count(*) AS release_rows FROM game_releases GROUP BY 1, 2),
t AS (SELECT *, sum(release_rows) OVER (PARTITION BY publisher) AS pub_rows FROM agg)
SELECT publisher, genre, CAST(release_rows AS BIGINT) AS release_rows, 100.0 * release_rows / pub_rows AS share_pct
FROM t WHERE pub_rows >= 20
