"""Estimates of total sales for releases that lack them.

Total sales follow from the regional ones, but most releases have only some of these.  So there is a linear
model for every set of inputs that a release may have, fitted on all training releases with at least these
inputs.  One pass gathers the sums for all models: those of a set are added up over the sets that contain it.

Besides the regions and the critics' score there is one input that is never missing: what releases of the
same developer and publisher usually sell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import split_flag, usable
from releaselens.operators.models import gram_sums, solve_min_norm
from releaselens.schema import REGIONS

INPUTS = [*REGIONS, "critic_score"]
SPLIT_SEED = "42"
LEAST_ROWS = 30  # training releases that a model is fitted on, unless it has the usual sales only
PRIOR_RELEASES = 20  # weight of the wider group in a developer's or publisher's mean


def with_usual_sales(rows: DataFrame, train: Column, measure: str = "total_sales", into: str = "usual") -> DataFrame:
    """The rows with the mean of their developer's training rows, drawn towards the publisher's and that of all.

    A developer or publisher without training rows counts as an average one.
    """
    learned = rows.where(train)
    overall = learned.agg(F.avg(measure)).scalar()

    def means(column: str, mean: str, count: str) -> DataFrame:
        return learned.groupBy(F.col(column).alias(f"_{column}")).agg(F.avg(measure).alias(mean), F.count("*").alias(count))

    for column in ("publisher", "developer"):
        same = F.col(column).eqNullSafe(F.col(f"_{column}"))
        rows = rows.join(means(column, f"_{column}_mean", f"_{column}_count"), same, "left")

    def drawn(column: str, wider: Column) -> Column:
        count, mean = (F.coalesce(f"_{column}_{part}", F.lit(0)) for part in ("count", "mean"))
        return (count * mean + PRIOR_RELEASES * wider) / (count + PRIOR_RELEASES)

    own = [f"_{column}{part}" for column in ("publisher", "developer") for part in ("", "_mean", "_count")]
    return rows.withColumn(into, drawn("developer", drawn("publisher", overall))).drop(*own)


def _fit(sums: dict[int, dict], known: int) -> list[float]:
    """Coefficients (constant, usual sales, each input) for releases with these inputs, as bits."""
    total = len(INPUTS) + 2
    subsets = sorted((s for s in range(1 << len(INPUTS)) if s & known == s), key=lambda s: (-s.bit_count(), s))
    for chosen in subsets:  # the largest set of inputs that enough releases have
        rows = [row for inputs, row in sums.items() if inputs & chosen == chosen]
        if sum(row["n"] for row in rows) >= LEAST_ROWS or not chosen:
            break
    places = [0, 1, *(i + 2 for i in range(len(INPUTS)) if chosen >> i & 1)]
    added = {}
    for i, a in enumerate(places):
        added[f"b_{i}"] = sum(row[f"b_{a}"] for row in rows)
        for j, b in enumerate(places[i:], i):
            added[f"g_{i}_{j}"] = sum(row[f"g_{a}_{b}"] for row in rows)
    found = np.zeros(total)
    found[places] = solve_min_norm(added, len(places))
    return found.tolist()


def estimate_missing_sales(df: DataFrame) -> DataFrame:
    """An estimate for every release without total sales, and for those held out to test the estimates.

    Missing and NaN inputs are left out of a release's model.  Estimates lie between 0 and the greatest total
    that was learned from.  Without any release to learn from there are no rows.
    """
    known = usable("total_sales")
    role = F.when(~known, "missing").when(split_flag(SPLIT_SEED), "training").otherwise("holdout")
    rows = df.select("title", "console", "release_date", "publisher", "developer", "total_sales", *INPUTS, role.alias("role"))
    inputs = sum(F.when(usable(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(INPUTS))
    filled = {c: F.when(usable(c), F.col(c)).otherwise(0.0) for c in INPUTS}
    regions = sum(usable(c).cast("int") for c in REGIONS)
    rows = rows.withColumns({"inputs": inputs, "regions_known": regions, **filled})
    rows = with_usual_sales(rows, F.col("role") == "training")

    learned = rows.where("role = 'training'").groupBy("inputs")
    sums = learned.agg(
        F.count("*").alias("n"), F.max("total_sales").alias("most"), *gram_sums("total_sales", ["usual", *INPUTS])
    ).collect()  # a row for each set of inputs
    found = {row["inputs"]: row.asDict() for row in sums}
    most = max((row["most"] for row in sums), default=0.0)
    models = [_fit(found, inputs) for inputs in range(1 << len(INPUTS))]
    tables = [F.array(*(F.lit(model[i]) for model in models)) for i in range(len(INPUTS) + 2)]
    values = [F.lit(1.0), F.col("usual"), *map(F.col, INPUTS)]
    total = sum(F.get(table, F.col("inputs")) * value for table, value in zip(tables, values))
    return rows.where((F.col("role") != "training") & F.lit(bool(found))).select(
        "title",
        "console",
        "release_date",
        "role",
        "regions_known",
        F.when(F.col("role") == "holdout", F.col("total_sales")).alias("actual"),
        F.greatest(F.lit(0.0), F.least(total, F.lit(most))).alias("estimate"),
    )


def holdout_error(estimates: DataFrame, df: DataFrame) -> DataFrame:
    """Mean absolute error on the releases held out, beside that of always giving the training median."""
    guess = df.where(usable("total_sales") & split_flag(SPLIT_SEED)).agg(F.median("total_sales")).scalar()
    return estimates.where("role = 'holdout'").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("error"),
        F.avg(F.abs(guess - F.col("actual"))).alias("error_of_median"),
    )
