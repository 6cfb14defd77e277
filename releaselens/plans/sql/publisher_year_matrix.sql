-- Zero-filled year x publisher release counts for the 10 publishers with most releases.
WITH kept AS (
  SELECT publisher, title, year(release_date) AS year FROM game_releases
), top AS (
  SELECT publisher FROM kept WHERE publisher IS NOT NULL GROUP BY publisher
  ORDER BY count(title) DESC, publisher ASC LIMIT 10
), counts AS (
  SELECT year, publisher, count(title) AS n FROM kept
  WHERE publisher IN (SELECT publisher FROM top) AND year IS NOT NULL GROUP BY 1, 2
), years AS (SELECT DISTINCT year FROM counts)
SELECT CAST(y.year AS BIGINT) AS year, t.publisher, CAST(coalesce(c.n, 0) AS BIGINT) AS release_count
FROM years y CROSS JOIN top t LEFT JOIN counts c ON c.year = y.year AND c.publisher = t.publisher
