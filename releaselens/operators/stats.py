"""Correlations, histograms and kernel density estimates, computed on Spark.

All statistics are single-pass aggregates with partial (map-side) combination.
Per-row work never leaves the JVM: bins are arithmetic on columns, and the
density is evaluated per distinct score, whose count does not grow with rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 20
DENSITY_POINTS = 200


def pearson(x: str, y: str) -> Column:
    """Population covariance over the product of population deviations.

    NULL when either deviation is 0 or no row takes part (no ANSI error).
    """
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlations_with(df: DataFrame, target: str, others: Sequence[str], by: Sequence[str] = (),
                      name_col: str = "measure") -> DataFrame:
    """Pearson r of one column with each of the others, one row per other column.

    One aggregate computes every coefficient; `stack` turns it into rows.
    """
    aggs = [pearson(target, o).alias(f"r_{i}") for i, o in enumerate(others)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"'{o}', r_{i}" for i, o in enumerate(others))
    stacked = F.expr(f"stack({len(others)}, {pairs}) as ({name_col}, r)")
    return wide.select(*by, stacked, "n")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair (x, y) of the columns with its Pearson r.

    Each unordered pair is aggregated once, in one pass; the diagonal is 1
    unless the column is constant.
    """
    aggs = []
    entries = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_pop(a).alias(f"s_{i}"))
        for j, b in enumerate(cols):
            if j > i:
                aggs.append(pearson(a, b).alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = f"CASE WHEN s_{i} > 0 THEN CAST(1.0 AS DOUBLE) END"
            else:
                r = f"r_{min(i, j)}_{max(i, j)}"
            entries.append(f"'{a}', '{b}', {r}")
    stacked = F.expr(f"stack({len(entries)}, {', '.join(entries)}) as (x, y, r)")
    return wide.select(stacked)


def _bin_of(v: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin k in 1..bins with lo + (k-1)w <= v < lo + kw; the top edge goes to the last bin.

    The first guess from division is corrected against the edges as written, so
    a value on an edge lands where the edge comparison puts it.
    """
    guess = F.floor((v - lo) / w).cast("long") + 1
    fixed = (
        F.when(v < lo + (guess - 1) * w, guess - 1)
        .when(v >= lo + guess * w, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, value: str, sums: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """Counts (and optional sums) in equal-width bins from the least to the greatest value.

    Equal least and greatest values widen the range by 0.5 each way.  Every bin
    is returned, empty ones with 0; no rows give no output.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    ).scalar()
    lo = bounds.getField("lo")
    w = (bounds.getField("hi") - lo) / bins
    binned = df.select(_bin_of(F.col(value), lo, w, bins).alias("bin"), *sums)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(s).alias(s) for s in sums]
    counts = binned.groupBy("bin").agg(*aggs)
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin")).where(lo.isNotNull())
    grid = grid.select("bin", (lo + (F.col("bin") - 1) * w).alias("lo"), (lo + F.col("bin") * w).alias("hi"))
    out = grid.join(counts, "bin", "left")
    fills = {"n": 0, **{s: 0.0 for s in sums}}
    return out.fillna(fills).select("bin", "lo", "hi", "n", *sums)


def gaussian_kde(df: DataFrame, value: str, points: int = DENSITY_POINTS, bins: int = BINS) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5), on a grid.

    The grid has `points` values from the least to the greatest value.  Rows are
    first reduced to (distinct value, count); each distinct value contributes
    to every grid point, and a partial aggregate per grid point sums them.
    `scaled` puts the curve on the histogram's count scale.  No rows come out
    when n < 2 or the deviation is 0.
    """
    stats = df.agg(
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("s"),
    ).select(F.struct("lo", "hi", "n", "s").alias("st")).scalar()
    lo, hi, n, s = (stats.getField(k) for k in ("lo", "hi", "n", "s"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    counts = df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    grid = F.explode(F.sequence(F.lit(1), F.lit(points)))
    spread = counts.where((n >= 2) & (s > 0)).select(grid.alias("i"), "v", "c")
    x = lo + (hi - lo) * (F.col("i") - 1) / (points - 1)
    z = (x - F.col("v")) / h
    kernel = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = spread.groupBy("i").agg(F.sum(F.col("c") * kernel).alias("k"))
    return dens.select(
        F.col("i").cast("long").alias("i"),
        x.alias("x"),
        (F.col("k") / (n * h)).alias("density"),
        (F.col("k") / (n * h) * n * (hi - lo) / bins).alias("scaled"),
    )
