-- Total sales in each of the 20 critic-score bins of the histogram.
WITH m AS (SELECT critic_score AS v, total_sales FROM game_releases WHERE (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales))),
b AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM m
), p AS (SELECT lo, (hi - lo) / 20 AS w FROM b WHERE lo IS NOT NULL),
g AS (SELECT v, total_sales, lo, w, CAST(floor((v - lo) / w) AS BIGINT) + 1 AS k FROM m, p),
f AS (
  SELECT least(greatest(CASE WHEN v < lo + (k - 1) * w THEN k - 1 WHEN v >= lo + k * w THEN k + 1 ELSE k END, 1), 20) AS bin,
         total_sales
  FROM g
), c AS (SELECT bin, count(*) AS n, sum(total_sales) AS s FROM f GROUP BY bin),
bins AS (SELECT CAST(range + 1 AS BIGINT) AS bin FROM range(20))
SELECT bins.bin, p.lo + (bins.bin - 1) * p.w AS lo, p.lo + bins.bin * p.w AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       round(coalesce(c.s, 0.0), 3) AS total_sales
FROM bins CROSS JOIN p LEFT JOIN c ON c.bin = bins.bin
