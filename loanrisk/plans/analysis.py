"""Portfolio analysis jobs over the analysis frame (loans with their account,
customer and delinquency observations)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.encoders import age_band, age_from_birth_date
from loanrisk.functions.parsing import region_key
from loanrisk.operators import analytics as A
from loanrisk.plans.common import AS_OF, read_analysis_frame
from loanrisk.session import materialise


def analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis frame itself."""
    return read_analysis_frame(spark, folder)


def default_rate_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which jobs default most: default rate per exact job value, highest first."""
    rates = A.default_rate_by(read_analysis_frame(spark, folder), "job")
    return A.rank_default_rates(rates, "job")


def default_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per exact product type, over labelled rows."""
    frame = read_analysis_frame(spark, folder)
    return A.default_rate_by(frame, "product_type", with_count=True).orderBy("product_type")


def default_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per region, with region names trimmed and lower-cased."""
    frame = read_analysis_frame(spark, folder, extra_customer_columns=("region",))
    frame = frame.withColumn("region_key", region_key(F.col("region")))
    return A.default_rate_by(frame, "region_key", with_count=True).orderBy("region_key")


def default_rate_by_age_band(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Default rate per borrower age band (age in calendar years at ``as_of``)."""
    frame = read_analysis_frame(spark, folder)
    order, label = age_band(age_from_birth_date(F.col("birth_date"), as_of))
    banded = frame.filter(F.col("default_flag").isNotNull()).select(
        order.alias("band_order"), label.alias("age_band"), "default_flag")
    return (banded.filter(F.col("band_order").isNotNull())
            .groupBy("band_order", "age_band")
            .agg(F.count(F.lit(1)).alias("n_labelled"),
                 F.avg(F.col("default_flag").cast("int")).alias("default_rate"))
            .orderBy("band_order"))


def principal_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each analysed row's principal quartile bucket, from 'Bajo' to 'Muy Alto'."""
    return A.quantile_buckets(read_analysis_frame(spark, folder))


def default_rate_by_principal_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate in each principal quartile bucket, in bucket order."""
    frame = materialise(read_analysis_frame(spark, folder), "analysis_frame")
    return A.default_rate_by_bucket(A.quantile_buckets(frame), frame)


def exposure_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Principal of defaulted (loss) versus repaid (gain) rows."""
    return A.exposure_by_outcome(read_analysis_frame(spark, folder))


def principal_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width principal bins with counts."""
    return A.histogram(read_analysis_frame(spark, folder), bins=50)


def principal_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of principal scaled to overlay the fifty-bin histogram."""
    return A.density_curve(read_analysis_frame(spark, folder))


def principal_density_by_default(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-area kernel densities of principal for defaulted and repaid rows."""
    return A.density_by_class(read_analysis_frame(spark, folder))


def principal_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.box_stats(read_analysis_frame(spark, folder))


def principal_box_stats_hazen(spark: SparkSession, folder: str) -> DataFrame:
    return A.box_stats_hazen(read_analysis_frame(spark, folder))


def approx_principal_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of principal per outcome from a bounded-memory sketch."""
    return A.approx_quartiles(read_analysis_frame(spark, folder))


def analysis_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.profile(read_analysis_frame(spark, folder))


def extreme_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The analysed rows with the largest and the smallest principal."""
    return A.extreme_rows(read_analysis_frame(spark, folder))


def preview_analysis_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.preview(read_analysis_frame(spark, folder), 5)
