"""Regression operators: grouped ridge lines, least squares and random forests.

The one-feature ridge line has a closed form in population moments, so any
number of series fit in one grouped aggregate.  Least squares aggregates the
Gram matrix on the executors and solves the small system on the driver, the
way MLlib's normal-equation solver does.  Forests use MLlib itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from releaselens.functions.columns import usable

RIDGE_LAMBDA = 0.1


def ridge_lines(df: DataFrame, x: str, targets: Sequence[str], by: Sequence[str],
                lam: float = RIDGE_LAMBDA, train: str | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """One ridge line per group and target, with an unpenalised intercept.

    With the feature and label standardised, as MLlib does, a single feature
    gives slope = covar_pop(x, y) / (var_pop(x) * (1 + lam / stddev_pop(y))).
    A constant feature or label gives slope 0.  Columns: the group keys,
    `n`, `mean_x`, then `slope_i`, `intercept_i` and `mean_y_i` per target i.
    With `train`, only rows where that column is true are fitted on; `also`
    adds aggregates over all rows in the same pass.
    """
    def fitted(c: str) -> Column:
        return F.when(F.col(train), F.col(c)) if train else F.col(c)

    aggs = [
        *also,
        F.count(fitted(x)).alias("n"),
        F.avg(fitted(x)).alias("mean_x"),
        F.var_pop(fitted(x)).alias("var_x"),
        F.stddev_pop(fitted(x)).alias("sd_x"),
    ]
    for i, t in enumerate(targets):
        aggs += [
            F.avg(fitted(t)).alias(f"mean_y_{i}"),
            F.stddev_pop(fitted(t)).alias(f"sd_y_{i}"),
            F.covar_pop(fitted(x), fitted(t)).alias(f"cov_{i}"),
        ]
    m = df.groupBy(*by).agg(*aggs)
    cols: list[Column] = [F.col(b) for b in by] + [F.col("n"), F.col("mean_x")]
    for i, _ in enumerate(targets):
        fit = (F.col("sd_x") > 0) & (F.col(f"sd_y_{i}") > 0)
        slope = F.when(
            fit, F.col(f"cov_{i}") / (F.col("var_x") * (1 + F.lit(lam) / F.col(f"sd_y_{i}")))
        ).otherwise(F.lit(0.0))
        cols += [
            slope.alias(f"slope_{i}"),
            (F.col(f"mean_y_{i}") - slope * F.col("mean_x")).alias(f"intercept_{i}"),
            F.col(f"mean_y_{i}"),
        ]
    kept = m.columns[len(by) : len(by) + len(also)]
    return m.select(*cols, *kept)


def line_at(i: int, x: Column) -> Column:
    """Value of line i at x, written about the mean of x for accuracy."""
    return F.col(f"mean_y_{i}") + F.col(f"slope_{i}") * (x - F.col("mean_x"))


def stack_targets(df: DataFrame, targets: Sequence[str], keep: Sequence[str],
                  per_target: dict[str, str]) -> DataFrame:
    """Turn per-target columns `<name>_<i>` into one row per target."""
    entries = []
    for i, t in enumerate(targets):
        entries.append(", ".join([f"'{t}'"] + [f"{col}_{i}" for col in per_target.values()]))
    names = ", ".join(["target", *per_target.keys()])
    stacked = F.expr(f"stack({len(targets)}, {', '.join(entries)}) as ({names})")
    return df.select(*keep, stacked)


# ---------------------------------------------------------------- least squares


def gram_sums(label: str, features: Sequence[str], mask: Column | None = None) -> list[Column]:
    """Aggregates of X'X (upper triangle) and X'y, with a leading column of ones.

    With a mask, only the rows where it is true contribute.
    """
    xs = [F.lit(1.0)] + [F.col(f) for f in features]

    def total(c: Column) -> Column:
        return F.sum(c if mask is None else F.when(mask, c))

    aggs = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(total(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        aggs.append(total(xs[i] * F.col(label)).alias(f"b_{i}"))
    return aggs


def solve_min_norm(row, k: int, rtol: float = 1e-12) -> np.ndarray:
    """Minimum-norm solution of the normal equations from aggregated sums.

    pinv(X'X) X'y equals the minimum-norm least-squares solution of X b = y;
    singular values below `rtol` times the largest count as zero.
    """
    g = np.zeros((k, k))
    b = np.zeros(k)
    for i in range(k):
        b[i] = row[f"b_{i}"] or 0.0
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    return np.linalg.pinv(g, rtol=rtol) @ b


# ---------------------------------------------------------------- forests

FOREST_OUTPUT = StructType(
    [
        StructField("target", StringType(), True),
        StructField("prediction", DoubleType(), True),
        StructField("r2", DoubleType(), True),
        StructField("n_train", LongType(), True),
        StructField("n_test", LongType(), True),
    ]
)


def holdout_r2(label: str, prediction: str = "prediction") -> Column:
    """1 - mean squared error / population variance of the label, NULL when undefined."""
    mse = F.avg(F.pow(F.col(label) - F.col(prediction), 2))
    return F.try_subtract(F.lit(1.0), F.try_divide(mse, F.var_pop(label)))


def forest_estimates(rows: DataFrame, targets: Sequence[str],
                     features_for: Callable[[str], Sequence[str]],
                     newest_order: Sequence[Column], num_trees: int = 10, max_depth: int = 5,
                     seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Fit one random forest per target on the `is_train` rows.

    Returns one row per target: the prediction for the first holdout row under
    `newest_order`, the holdout R squared and the row counts.  The training
    rows are hash-partitioned to a fixed count and sorted within partitions,
    so the seeded forest does not depend on how the input was partitioned.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    spark = rows.sparkSession
    counts = rows.agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
    ).first()
    n_train, n_test = int(counts["n_train"]), int(counts["n_test"])
    if n_train + n_test < 2 or n_train == 0:
        return spark.createDataFrame([], FOREST_OUTPUT)

    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in rows.columns if c != "is_train"]
    train = rows.where("is_train").repartition(parts, *cols).sortWithinPartitions(*cols).persist()
    hold = rows.where(~F.col("is_train"))
    newest = hold.orderBy(*newest_order).limit(1)

    def fit(target: str) -> DataFrame:
        assembler = VectorAssembler(inputCols=list(features_for(target)), outputCol="features")
        forest = RandomForestRegressor(
            featuresCol="features", labelCol=target, numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = forest.fit(assembler.transform(train))
        score = model.transform(assembler.transform(hold)).agg(holdout_r2(target).alias("r2"))
        guess = model.transform(assembler.transform(newest)).select("prediction").scalar()
        return score.select(
            F.lit(target).alias("target"),
            guess.cast("double").alias("prediction"),
            F.col("r2").cast("double").alias("r2"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.lit(n_test).cast("long").alias("n_test"),
        )

    # The fits are independent Spark jobs; submitting them from several driver
    # threads lets the scheduler run them side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        rows_out = list(pool.map(fit, targets))
    train.unpersist()
    out = rows_out[0]
    for row in rows_out[1:]:
        out = out.unionByName(row)
    return out


def fill_unusable(c: str, value: float = 0.0) -> Column:
    """Replace NULL and NaN by a value."""
    return F.when(usable(c), F.col(c)).otherwise(F.lit(value)).alias(c)
