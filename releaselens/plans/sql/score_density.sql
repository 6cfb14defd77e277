-- Gaussian kernel density of critic scores (Scott's bandwidth) on 200 points, and on the count scale.
WITH m AS (SELECT critic_score AS v FROM game_releases WHERE (critic_score IS NOT NULL AND NOT isnan(critic_score)) AND (total_sales IS NOT NULL AND NOT isnan(total_sales)) AND (na_sales IS NOT NULL AND NOT isnan(na_sales)) AND (jp_sales IS NOT NULL AND NOT isnan(jp_sales)) AND (pal_sales IS NOT NULL AND NOT isnan(pal_sales)) AND (other_sales IS NOT NULL AND NOT isnan(other_sales))),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n, stddev_samp(v) AS sd FROM m),
h AS (SELECT lo, hi, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
c AS (SELECT v, count(*) AS c FROM m GROUP BY v),
pts AS (SELECT CAST(range + 1 AS BIGINT) AS i FROM range(200)),
x AS (SELECT i, lo + (hi - lo) * (i - 1) / 199 AS x, lo, hi, n, h FROM pts CROSS JOIN h),
k AS (
  SELECT i, x, lo, hi, n, h, sum(c.c * exp(-0.5 * ((x - c.v) / h) * ((x - c.v) / h)) / sqrt(2 * pi())) AS k
  FROM x CROSS JOIN c GROUP BY i, x, lo, hi, n, h
)
SELECT i, x, k / (n * h) AS density, k / (n * h) * n * (hi - lo) / 20 AS scaled FROM k
