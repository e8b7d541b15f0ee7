"""Portfolio analytics over the analysis frame: rates, buckets and distributions.

Every statistic is an aggregation that Spark combines map-side. Where a job
needs a handful of scalars first (histogram range, kernel bandwidth,
quartiles), it computes them first, brings back those few numbers and
inlines them as literals in the second pass; nothing proportional to the
data ever reaches the driver. Exact quartiles come from
:mod:`loanrisk.operators.quantiles`, which never holds a whole group's
values in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.encoders import outcome_label
from loanrisk.operators.quantiles import exact_quantiles, linear_rank, midpoint_rank

BUCKET_LABELS = ("Bajo", "Medio", "Alto", "Muy Alto")  # low, medium, high, very high


def default_rate_by(frame: DataFrame, key: str | Column, name: str | None = None,
                    with_count: bool = False) -> DataFrame:
    """Mean of ``default_flag`` (true=1) per value of ``key``; NULL keys dropped.

    The rate covers rows with a non-NULL flag; it is NULL for a group with none.
    ``with_count`` adds ``n_labelled`` and keeps only groups with a labelled row.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "key")
    flag = F.col("default_flag")
    grouped = frame.select(key_col.alias(name), flag).filter(F.col(name).isNotNull())
    aggs = [F.avg(flag.cast("int")).alias("default_rate")]
    if with_count:
        aggs.insert(0, F.count(flag).alias("n_labelled"))
        grouped = grouped.filter(flag.isNotNull())
    return grouped.groupBy(name).agg(*aggs)


def rank_default_rates(rates: DataFrame, key: str) -> DataFrame:
    """Highest default rate first; ties by key."""
    return rates.orderBy(F.col("default_rate").desc_nulls_last(), F.col(key).asc())


def _quantile_edges(frame: DataFrame, x: Column) -> list[float] | None:
    values = frame.select(x.alias("x"))
    row = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    _, quartiles = exact_quantiles(values, "x", [0.25, 0.5, 0.75])[None]
    return [row["lo"], *quartiles, row["hi"]]


def quantile_buckets(frame: DataFrame, value: str = "principal_amount",
                     key: str = "delinquency_id") -> DataFrame:
    """Four right-closed quartile buckets of ``value`` (the minimum falls in the first).

    Edges are the minimum, the exact 0.25/0.5/0.75 quantiles (linear
    interpolation, see :mod:`loanrisk.operators.quantiles`) and the maximum
    of the non-NULL values. Equal edges make
    the buckets ambiguous, so the job fails instead of guessing.
    """
    x = F.col(value).cast("double")
    edges = _quantile_edges(frame, x)
    if edges is None:
        order = F.lit(None).cast("int")
    else:
        if any(a == b for a, b in zip(edges, edges[1:])):
            raise ValueError(f"quartile edges of {value} are not distinct: {edges}")
        order = (F.when(x.isNull(), F.lit(None))
                 .when(x <= F.lit(edges[1]), 1).when(x <= F.lit(edges[2]), 2)
                 .when(x <= F.lit(edges[3]), 3).otherwise(4)).cast("int")
    labels = F.when(order.isNotNull(),
                    F.element_at(F.array(*[F.lit(v) for v in BUCKET_LABELS]), order))
    return frame.select(key, value, order.alias("bucket_order"), labels.alias("rango_monto"))


def default_rate_by_bucket(buckets: DataFrame, frame: DataFrame,
                           key: str = "delinquency_id") -> DataFrame:
    """Default rate per quartile bucket; all four buckets appear, empty ones with NULL."""
    spark = frame.sparkSession
    labels = spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(BUCKET_LABELS)], "bucket_order int, rango_monto string")
    rates = (buckets.filter(F.col("bucket_order").isNotNull()).select(key, "bucket_order")
             .join(frame.select(key, "default_flag"), key)
             .groupBy("bucket_order")
             .agg(F.avg(F.col("default_flag").cast("int")).alias("default_rate")))
    return (labels.join(rates, "bucket_order", "left")
            .select("bucket_order", "rango_monto", "default_rate").orderBy("bucket_order"))


def exposure_by_outcome(frame: DataFrame) -> DataFrame:
    """Exact decimal sum of principal for defaulted and repaid rows."""
    return (frame.filter(F.col("default_flag").isNotNull())
            .groupBy("default_flag")
            .agg(F.sum("principal_amount").cast("decimal(24,2)").alias("total_principal"))
            .select("default_flag", outcome_label(F.col("default_flag")).alias("outcome"),
                    "total_principal"))


def histogram(frame: DataFrame, value: str = "principal_amount", bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins are kept.

    A constant column is widened by 0.5 on each side. A value is placed by
    its offset and then checked against the exact lower edges, so edge
    values land where the edge formula says.
    """
    spark = frame.sparkSession
    x = F.col(value).cast("double")
    data = frame.select(x.alias("x")).filter(F.col("x").isNotNull())
    row = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if row["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    lo_l, w_l = F.lit(lo), F.lit(width)
    guess = F.least(F.greatest(F.floor((F.col("x") - lo_l) / w_l).cast("int"), F.lit(0)),
                    F.lit(bins - 1))

    def lower_of(b: Column) -> Column:
        return lo_l + b.cast("double") * w_l

    adjusted = (F.when(F.col("x") < lower_of(guess), guess - 1)
                .when((guess < bins - 1) & (F.col("x") >= lower_of(guess + 1)), guess + 1)
                .otherwise(guess))
    counts = (data.select(F.least(F.greatest(adjusted, F.lit(0)), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"),
                    lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def _kde(values: DataFrame, params: dict, points: int) -> DataFrame:
    """(cls, point, x, density): Gaussian kernel density per class, from (cls, x, w) of distinct values.

    ``params`` has the kernel of each class. Each distinct value adds to every
    grid point; that is summed before the shuffle, which moves one row per
    class and point.
    """
    def of_class(name: str) -> Column:
        found = F.lit(None).cast("double")
        for cls, p in params.items():
            found = F.when(F.col("cls").eqNullSafe(F.lit(cls)), F.lit(float(p[name]))).otherwise(found)
        return found

    known = values.select("cls", "x", "w", *[of_class(n).alias(n) for n in ("start", "step", "h")]).filter(F.col("h").isNotNull())

    z = (F.col("x") - (F.col("start") + F.col("point") * F.col("step"))) / F.col("h")
    summed = (known.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
              .groupBy("cls", "point").agg(F.sum(F.col("w") * F.exp(-(z * z) / 2)).alias("total")))
    return summed.select("cls", "point", (of_class("start") + F.col("point") * of_class("step")).alias("x"),
                         (F.col("total") * of_class("norm")).alias("density"))


def _kde_params(stats_row, widen: float, points: int, scale_to_bins: int | None = None) -> dict | None:
    n, s = stats_row["n"], stats_row["s"]
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return None
    h = s * n ** (-1 / 5)
    lo, hi = float(stats_row["lo"]), float(stats_row["hi"])
    area = n * (hi - lo) / scale_to_bins if scale_to_bins else 1.0
    start, stop = lo - widen * h, hi + widen * h
    return {"h": h, "start": start, "step": (stop - start) / (points - 1), "norm": area / (n * h * math.sqrt(2 * math.pi))}


def density_curve(frame: DataFrame, value: str = "principal_amount", points: int = 200,
                  bins: int = 50) -> DataFrame:
    """Kernel density of ``value`` on ``points`` points over [min, max], scaled to bin counts.

    Bandwidth is Scott's rule, s * n^(-1/5).
    """
    data = frame.select(F.lit(0).alias("cls"), F.col(value).cast("double").alias("x"))
    return _density(data, points, 0.0, bins).drop("cls").orderBy("point")


def _density(data: DataFrame, points: int, widen: float, scale_to_bins: int | None = None) -> DataFrame:
    """(cls, point, x, density) of rows (cls, x), reduced to distinct values first."""
    data = data.filter(F.col("x").isNotNull() & F.col("cls").isNotNull())
    stats = data.groupBy("cls").agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                                    F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    params = {row["cls"]: p for row in stats if (p := _kde_params(row, widen, points, scale_to_bins))}
    return _kde(data.groupBy("cls", "x").agg(F.count(F.lit(1)).cast("double").alias("w")), params, points)


def density_by_class(frame: DataFrame, value: str = "principal_amount",
                     by: str = "default_flag", points: int = 200) -> DataFrame:
    """Unit-area kernel density per class, each on its own grid [min-3h, max+3h]."""
    data = frame.select(F.col(by).alias("cls"), F.col(value).cast("double").alias("x"))
    return _density(data, points, 3.0).withColumnRenamed("cls", by).orderBy(by, "point")


def _box_from_quartiles(data: DataFrame, quartiles: DataFrame, by: str) -> DataFrame:
    """Whiskers at the furthest values within 1.5 IQR of the box, and outlier counts."""
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # quartiles has one row per class (at most three for a boolean), so it is broadcast.
    whiskers = (data.join(F.broadcast(q.select(by, lo_fence.alias("lo_f"), hi_fence.alias("hi_f"))), by)
                .groupBy(by)
                .agg(F.min(F.when(F.col("x") >= F.col("lo_f"), F.col("x"))).alias("whisker_low"),
                     F.max(F.when(F.col("x") <= F.col("hi_f"), F.col("x"))).alias("whisker_high")))
    outliers = (data.join(F.broadcast(whiskers), by)
                .groupBy(by)
                .agg(F.count(F.when((F.col("x") < F.col("whisker_low"))
                                    | (F.col("x") > F.col("whisker_high")), 1)).alias("n_outliers")))
    return (q.join(whiskers, by).join(outliers, by)
            .select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.col("n_outliers").cast("bigint").alias("n_outliers"))
            .orderBy(by))


def _box_input(frame: DataFrame, value: str, by: str) -> DataFrame:
    return (frame.select(F.col(by), F.col(value).cast("double").alias("x"))
            .filter(F.col("x").isNotNull() & F.col(by).isNotNull()))


def _box(frame: DataFrame, value: str, by: str, rank) -> DataFrame:
    data = _box_input(frame, value, by)
    by_type = frame.schema[by].dataType.simpleString()
    per_class = exact_quantiles(data, "x", [0.25, 0.5, 0.75], by, rank)
    quartiles = frame.sparkSession.createDataFrame(
        [(g, n, *qs) for g, (n, qs) in per_class.items()],
        f"{by} {by_type}, n bigint, q1 double, median double, q3 double")
    return _box_from_quartiles(data, quartiles, by)


def box_stats(frame: DataFrame, value: str = "principal_amount", by: str = "default_flag") -> DataFrame:
    """Box-plot statistics per class with exact quartiles at zero-based rank (n-1)p."""
    return _box(frame, value, by, linear_rank)


def box_stats_hazen(frame: DataFrame, value: str = "principal_amount",
                    by: str = "default_flag") -> DataFrame:
    """Box-plot statistics with exact quartiles at midpoint rank n*p - 0.5 (clamped)."""
    return _box(frame, value, by, midpoint_rank)


def approx_quartiles(frame: DataFrame, value: str = "principal_amount", by: str = "default_flag",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per class with a bounded-memory sketch (rank error about 1/accuracy)."""
    data = _box_input(frame, value, by)
    return (data.groupBy(by)
            .agg(F.count("x").alias("n"),
                 F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select(by, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))
            .orderBy(by))


def profile(frame: DataFrame) -> DataFrame:
    """Type and non-NULL count of every column, plus the row count, in one pass."""
    names = frame.columns
    counts = frame.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(frame.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, c in enumerate(names)]))
    return counts.select(stack, F.col("__rows").cast("bigint").alias("n_rows"))


def extreme_rows(frame: DataFrame, value: str = "principal_amount",
                 tie_keys: tuple[str, ...] = ("loan_id", "delinquency_id")) -> DataFrame:
    """The rows with the greatest and least ``value``; ties go to the smallest keys.

    Each extreme is one max_by/min_by aggregation over a struct of the row,
    which Spark combines map-side; no sort of the frame is needed.
    """
    cols = frame.columns
    data = frame.filter(F.col(value).isNotNull())
    row = F.struct(*[F.col(c) for c in cols])
    # Order key: value, then the negated tie keys, so the largest struct wins the max.
    hi_key = F.struct(F.col(value), *[-F.col(k) for k in tie_keys])
    lo_key = F.struct(F.col(value), *[F.col(k) for k in tie_keys])
    picked = data.agg(F.max_by(row, hi_key).alias("mx"), F.min_by(row, lo_key).alias("mn"),
                      F.count(F.lit(1)).alias("n"))
    both = picked.filter(F.col("n") > 0).select(F.inline(F.array(
        F.struct(F.lit("max").alias("extreme"), F.col("mx").alias("r")),
        F.struct(F.lit("min").alias("extreme"), F.col("mn").alias("r")))))
    return both.select("extreme", *[F.col("r")[c].alias(c) for c in cols])


def preview(frame: DataFrame, n: int = 5, order: tuple[str, ...] = ("loan_id", "delinquency_id")) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, so no full sort is shuffled)."""
    return frame.orderBy(*order).limit(n)


def sum_exposure(df: DataFrame, key: str) -> DataFrame:
    """Loan count and exact decimal sums of principal and outstanding balance per key."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.sum("principal_amount").cast("decimal(24,2)").alias("total_principal"),
                 F.sum("outstanding_balance").cast("decimal(24,2)").alias("total_outstanding")))
