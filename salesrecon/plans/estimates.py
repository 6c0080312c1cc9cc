"""Cheap estimates over the sales table for dashboards: buyers, quantiles, heavy hitters.

Each is one aggregation pass with a bounded-size state per group, so it runs
over every day of a very large sales table: HyperLogLog++ sketches for
distinct buyers, Greenwald-Khanna summaries for quantiles, and an exact count
per SKU (the SKU domain is small) for the heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import marts
from salesrecon.plans.marts import MART_CTES
from salesrecon.session import materialize, run_dir

# Relative standard deviation of the distinct-buyer sketch; the tolerance
# promised to readers is 5%, five standard deviations away.
BUYERS_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_daily_buyers_of(sales: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    return (sales.groupBy(F.to_date("sale_ts").alias("sale_date"))
            .agg(F.approx_count_distinct("customer_email", rsd).cast("double").alias("buyers_estimate")))


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per sale date."""
    return approx_daily_buyers_of(marts.fct_sales(spark, data_dir))


def approx_amount_quantiles_of(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("sale_amount", [0.5, 0.9, 0.99], accuracy)
    return (sales.where(F.col("sale_amount").isNotNull()).groupBy("source_channel")
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("source_channel", "row_count",
                    *[F.col("q")[i].cast("decimal(29,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per channel."""
    return approx_amount_quantiles_of(marts.fct_sales(spark, data_dir))


def approx_top_skus_of(sales: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """SKUs holding at least ``share`` of all sales rows, with their counts.

    One pass counts rows per SKU (NULL included, so the total is every row) and stores
    the counts; the total then comes from that small per-SKU table.
    """
    per_sku = materialize(sales.groupBy("sku").agg(F.count(F.lit(1)).alias("n")),
                          run_dir(sales.sparkSession, "sku_counts"))
    total = per_sku.agg(F.sum("n").alias("total"))
    return (per_sku.crossJoin(F.broadcast(total))
            .where(F.col("sku").isNotNull() & (F.col("n") >= F.col("total") * share))
            .select("sku", F.col("n").alias("sales_estimate")))


def approx_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter SKUs with at least one percent of all sales."""
    return approx_top_skus_of(marts.fct_sales(spark, data_dir))


APPROX_TOP_SKUS_SQL = f"""
WITH {MART_CTES},
c AS (SELECT sku, count(*) AS n FROM fct_sales GROUP BY sku)
SELECT sku, n AS sales_estimate FROM c
WHERE sku IS NOT NULL AND n >= (SELECT sum(n) FROM c) * {HEAVY_HITTER_SHARE}"""
