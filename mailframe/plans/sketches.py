"""Jobs that compute single-pass approximate aggregates with small, stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import estimates
from mailframe.sources.archive import Archive


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recipients for each sender domain, per month and overall."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_domain_reach(archive.emails, archive.email_recipients)


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body length quantiles per month."""
    return estimates.estimate_body_length_quantiles(Archive(spark, data_dir).emails)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that account for at least 0.5% of all header entries."""
    return estimates.find_heavy_hitter_addresses(
        Archive(spark, data_dir).address_mentions
    )


def approx_monthly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of months, estimate the number of people active in both, as a measure of turnover."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_monthly_overlap(archive.emails, archive.email_recipients)
