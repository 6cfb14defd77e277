"""Rankings, market shares and scorecards of titles, genres, consoles and companies.

Each function takes the release table as a DataFrame and returns a lazy
DataFrame.  Sums are rounded half away from zero to 3 places before ranking, so
ties and shares do not depend on floating-point summation order; NaN
propagates and ranks above every number; NULL group keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import (
    complete,
    contains_text,
    period,
    release_year,
    round3,
    usable,
    year_range,
)
from releaselens.operators.ranking import (
    asc,
    desc,
    leaderboards,
    numbered,
    share_of_shown,
    share_of_total,
    share_within,
    top_per_group,
    top_ranked,
)
from releaselens.schema import LOADED_COLUMNS, MEASURES, REGIONS, SALES


def _where(df: DataFrame, pred) -> DataFrame:
    return df if pred is None else df.where(pred)


def top_titles(df: DataFrame, measure: str = "na_sales", top_n: int | None = 10,
               start=None, end=None) -> DataFrame:
    """Best-selling titles of one sales column, with shares of the titles shown.

    A title's sales are summed over all its consoles first; the optional period
    then applies to the title's earliest release date, so a title counts with
    its whole lifetime or not at all.  With `top_n=None` the whole sorted table
    comes back without rank and share.
    """
    agg = df.groupBy("title").agg(
        round3(F.sum(measure)).alias("sales"),
        F.min("release_date").alias("release_date"),
    )
    agg = _where(agg, period("release_date", start, end))
    order = [desc("sales"), asc("title")]
    if top_n is None:
        return agg.orderBy(*order)
    top = share_of_shown(top_ranked(agg, order, top_n), "sales")
    return top.select("rank", "title", "sales", "release_date", "share_pct")


def labelled_top_titles(df: DataFrame, measure: str = "na_sales", top_n: int = 10,
                        start=None, end=None) -> DataFrame:
    """The top-titles ranking with chart labels: '12M', '38%', ISO date."""
    from releaselens.functions.columns import iso_date, whole_label

    top = top_titles(df, measure, top_n, start, end)
    return top.select(
        "rank",
        "title",
        "sales",
        "share_pct",
        whole_label("sales", "M").alias("sales_label"),
        whole_label("share_pct", "%").alias("share_label"),
        iso_date("release_date").alias("date_label"),
    )


def top_titles_per_region(df: DataFrame, top_n: int = 10) -> DataFrame:
    """The top-titles list of every sales column from one aggregation.

    One shuffle sums all five columns per title; the long form then keeps the
    top rows of each column with a group limit that also runs map-side.
    """
    agg = df.groupBy("title").agg(
        F.min("release_date").alias("release_date"),
        *[round3(F.sum(m)).alias(m) for m in SALES],
    )
    pairs = ", ".join(f"'{m}', {m}" for m in SALES)
    long = agg.select("title", "release_date", F.expr(f"stack({len(SALES)}, {pairs}) as (measure, sales)"))
    top = top_per_group(long, ["measure"], [desc("sales"), asc("title")], top_n)
    top = share_within(top, "sales", ["measure"])
    return top.select("measure", "rank", "title", "sales", "release_date", "share_pct")


def genre_sales(df: DataFrame, measure: str = "other_sales", start=None, end=None) -> DataFrame:
    """Sales of one column per genre within an optional release period, ranked, with shares."""
    rows = _where(df, period("release_date", start, end))
    agg = share_of_total(rows.groupBy("genre").agg(round3(F.sum(measure)).alias("sales")), "sales")
    return numbered(agg, [desc("sales"), asc("genre")]).select("rank", "genre", "sales", "share_pct")


def platform_sales(df: DataFrame, measure: str = "jp_sales", start=None, end=None) -> DataFrame:
    """Sales of one column per console over fully filled rows, ranked, with shares.

    A row must be filled on all 13 loaded columns, last_update included.
    """
    rows = df.where(complete(LOADED_COLUMNS, MEASURES))
    rows = _where(rows, period("release_date", start, end))
    agg = share_of_total(rows.groupBy("console").agg(round3(F.sum(measure)).alias("sales")), "sales")
    return numbered(agg, [desc("sales"), asc("console")]).select("rank", "console", "sales", "share_pct")


def series_regional_sales(df: DataFrame, phrase: str) -> DataFrame:
    """The four regional sums of every title containing a phrase (literal, any case).

    Rows need all four regions non-NULL; NaN passes and propagates.
    """
    rows = df.where(F.col("title").isNotNull() & contains_text("title", phrase))
    rows = rows.where(F.col("na_sales").isNotNull() & F.col("jp_sales").isNotNull()
                      & F.col("pal_sales").isNotNull() & F.col("other_sales").isNotNull())
    return rows.groupBy("title").agg(*[round3(F.sum(r)).alias(r) for r in REGIONS])


def series_regions_long(df: DataFrame, phrase: str) -> DataFrame:
    """The regional sums of a series as one row per title and region."""
    wide = series_regional_sales(df, phrase)
    pairs = ", ".join(f"'{r}', {r}" for r in REGIONS)
    return wide.select("title", F.expr(f"stack({len(REGIONS)}, {pairs}) as (region, sales)"))


def genre_scorecard(df: DataFrame) -> DataFrame:
    """Genres ranked by exact median critic score, then total sales.

    The exact median keeps a map of value counts per group, so its state grows
    with the distinct scores of a genre, not with its rows.
    """
    agg = df.groupBy("genre").agg(
        round3(F.median("critic_score")).alias("median_score"),
        round3(F.sum("total_sales")).alias("total_sales"),
    )
    ranked = numbered(agg, [desc("median_score"), desc("total_sales"), asc("genre")])
    return ranked.select("rank", "genre", "median_score", "total_sales")


def _mean_of_rounded(c: str):
    return F.try_divide(round3(F.sum(c)), F.count(c))


def developer_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("developer").agg(
        round3(F.sum("total_sales")).alias("total_sales"),
        _mean_of_rounded("critic_score").alias("avg_score"),
    )


def developer_scorecard(df: DataFrame, top_n: int | None = 30) -> DataFrame:
    """Developers ranked by total sales (not score), with their mean critic score."""
    agg = developer_totals(df)
    order = [desc("total_sales"), asc("developer")]
    if top_n is None:
        return agg.orderBy(*order)
    return top_ranked(agg, order, top_n).select("rank", "developer", "total_sales", "avg_score")


def acclaimed_developers(df: DataFrame, min_sales: float = 10.0, top_n: int = 10) -> DataFrame:
    """The best-rated developers among those that sold more than `min_sales` million."""
    agg = developer_totals(df).where(F.col("total_sales") > min_sales)
    top = top_ranked(agg, [desc("avg_score"), desc("total_sales"), asc("developer")], top_n)
    return top.select("rank", "developer", "avg_score", "total_sales")


def publisher_totals(df: DataFrame) -> DataFrame:
    """Per publisher: total sales, releases (rows with a title) and mean score."""
    return df.groupBy("publisher").agg(
        round3(F.sum("total_sales")).alias("total_sales"),
        F.count("title").alias("release_count"),
        _mean_of_rounded("critic_score").alias("avg_score"),
    )


def publisher_scorecard(df: DataFrame, top_n: int | None = 30) -> DataFrame:
    """Publishers ranked by total sales, with release count and mean score."""
    agg = publisher_totals(df)
    order = [desc("total_sales"), asc("publisher")]
    if top_n is None:
        return agg.orderBy(*order)
    top = top_ranked(agg, order, top_n)
    return top.select("rank", "publisher", "total_sales", "release_count", "avg_score")


def publisher_dual_leaderboard(df: DataFrame, top_n: int = 30) -> DataFrame:
    """Top publishers by sales and by number of releases, from one aggregate."""
    agg = publisher_totals(df)
    boards = {
        "sales": [desc("total_sales"), asc("publisher")],
        "count": [desc("release_count"), asc("publisher")],
    }
    out = leaderboards(agg, boards, top_n)
    return out.select("ranked_by", "rank", "publisher", "total_sales", "release_count", "avg_score")


def _kept_years(df: DataFrame, start_year, end_year) -> DataFrame:
    rows = _where(df, year_range("release_date", start_year, end_year))
    return rows.withColumn("year", release_year().cast("long"))


def publisher_releases_by_year(df: DataFrame, start_year: int | None = None,
                               end_year: int | None = None) -> DataFrame:
    """Releases (rows with a title) per publisher and year, optionally within years."""
    rows = _kept_years(df, start_year, end_year)
    return rows.groupBy("publisher", "year").agg(F.count("title").alias("release_count"))


def publisher_year_matrix(df: DataFrame, start_year: int | None = None, end_year: int | None = None,
                          top_n: int = 10) -> DataFrame:
    """Zero-filled year-by-publisher release counts for the publishers with most releases.

    The kept publishers travel as one small array (a scalar subquery of at most
    `top_n` names), so neither the filter nor the zero-filling needs a join
    with the large table.
    """
    rows = _kept_years(df, start_year, end_year)
    totals = (
        rows.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count("title").alias("total"))
    )
    top = totals.orderBy(desc("total"), asc("publisher")).limit(top_n)
    names = top.agg(F.collect_list("publisher")).scalar()
    kept = rows.where(F.array_contains(names, F.col("publisher")))
    counts = kept.where(F.col("year").isNotNull()).groupBy("year", "publisher").agg(
        F.count("title").alias("release_count")
    )
    years = counts.select("year").distinct()
    grid = years.select("year", F.explode(names).alias("publisher"))
    return (
        grid.join(counts, ["year", "publisher"], "left")
        .fillna({"release_count": 0})
        .select("year", "publisher", "release_count")
    )


def publisher_top_titles(df: DataFrame, top_n: int = 3) -> DataFrame:
    """Each publisher's best-selling titles by summed total sales."""
    agg = (
        df.where(F.col("publisher").isNotNull())
        .groupBy("publisher", "title")
        .agg(round3(F.sum("total_sales")).alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    top = top_per_group(agg, ["publisher"], [desc("sales"), asc("title")], top_n)
    return top.select("publisher", "rank", "title", "sales")


def top_titles_per_year(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Best-selling titles of each release year, each year counted on its own rows."""
    agg = (
        df.where(F.col("release_date").isNotNull())
        .groupBy(release_year().cast("long").alias("year"), "title")
        .agg(round3(F.sum("total_sales")).alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    top = top_per_group(agg, ["year"], [desc("sales"), asc("title")], top_n)
    return top.select("year", "rank", "title", "sales")


def region_mix_by_console(df: DataFrame) -> DataFrame:
    """Each console's four regional sums and each region's share of them."""
    rows = df.where(usable("na_sales") & usable("jp_sales") & usable("pal_sales") & usable("other_sales"))
    agg = rows.groupBy("console").agg(*[round3(F.sum(r)).alias(r) for r in REGIONS])
    total = F.col("na_sales") + F.col("jp_sales") + F.col("pal_sales") + F.col("other_sales")
    shares = [F.try_divide(F.col(r) * F.lit(100.0), total).alias(r.replace("_sales", "_pct")) for r in REGIONS]
    return agg.select("console", *REGIONS, *shares)


def region_share_by_year(df: DataFrame) -> DataFrame:
    """Each year's four regional sums and their shares of the year's sales."""
    rows = df.where(F.col("release_date").isNotNull() & usable("na_sales") & usable("jp_sales")
                    & usable("pal_sales") & usable("other_sales"))
    agg = rows.groupBy(release_year().cast("long").alias("year")).agg(
        *[round3(F.sum(r)).alias(r) for r in REGIONS]
    )
    total = F.col("na_sales") + F.col("jp_sales") + F.col("pal_sales") + F.col("other_sales")
    pairs = ", ".join(f"'{r}', {r}" for r in REGIONS)
    long = agg.select("year", total.alias("_t"), F.expr(f"stack({len(REGIONS)}, {pairs}) as (region, sales)"))
    return long.select("year", "region", "sales", F.try_divide(F.col("sales") * F.lit(100.0), F.col("_t")).alias("share_pct"))


def genre_share_by_year(df: DataFrame) -> DataFrame:
    """Each genre's share of its release year's total sales."""
    rows = df.where(F.col("release_date").isNotNull() & usable("total_sales"))
    agg = rows.groupBy(release_year().cast("long").alias("year"), "genre").agg(
        round3(F.sum("total_sales")).alias("sales")
    )
    return share_within(agg, "sales", ["year"]).select("year", "genre", "sales", "share_pct")


def publisher_year_matrix_wide(df: DataFrame, start_year: int | None = None, end_year: int | None = None,
                               top_n: int = 10) -> DataFrame:
    """The year-by-publisher matrix in wide form: one column per kept publisher, newest year first.

    Fetching the at most `top_n` publisher names is the one eager step; it
    fixes the output columns.
    """
    from releaselens.operators.reshape import pivot_wide

    long = publisher_year_matrix(df, start_year, end_year, top_n)
    names = sorted({r.publisher for r in long.select("publisher").distinct().collect()})
    wide = pivot_wide(long, "year", "publisher", "release_count", names)
    return wide.orderBy(F.col("year").desc())
