"""SKUs that the same customers buy, for recommendations and shelf planning.

A pair can only be common if both of its SKUs are, so rare SKUs leave before pairs are
formed. With a share of ``p`` percent, at most ``100 / p`` times as many SKUs stay as a
customer buys on average. That also bounds what a shared address with thousands of SKUs
adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import marts
from salesrecon.plans.marts import MART_CTES
from salesrecon.session import materialize, run_dir

MIN_PERCENT = 1


def bought_together_of(sales: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs of SKUs that at least ``min_percent`` of the customers bought both of.

    ``lift`` is how many times more customers bought both than if the two had nothing to
    do with each other. Rows without an address or a SKU count for nothing.
    """
    bought = materialize(sales.where("customer_email is not null and sku is not null")
                         .select("customer_email", "sku").distinct(), run_dir(sales.sparkSession, "bought_together"))
    total = bought.agg(F.count_distinct("customer_email").alias("customers"))
    common = F.col("buyers") * 100 >= F.col("customers") * min_percent
    skus = bought.groupBy("sku").agg(F.count("*").alias("buyers")).crossJoin(total).where(common)
    baskets = (bought.join(skus, "sku", "left_semi").groupBy("customer_email")
               .agg(F.sort_array(F.collect_set("sku")).alias("skus")))
    pairs = (baskets.select("skus", F.posexplode("skus").alias("place", "sku_a"))
             .select("sku_a", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("buyers")))
    sides = [skus.select(F.col("sku").alias(f"sku_{s}"), F.col("buyers").alias(f"buyers_{s}")) for s in "ab"]
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return (pairs.crossJoin(total).where(common).join(sides[0], "sku_a").join(sides[1], "sku_b")
            .select("sku_a", "sku_b", "buyers", "buyers_a", "buyers_b",
                    (F.col("buyers").cast("double") * F.col("customers") / by_chance).alias("lift")))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU pairs that at least one percent of all customers bought, and their lift."""
    return bought_together_of(marts.fct_sales(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH {MART_CTES},
bought AS (SELECT DISTINCT customer_email, sku FROM fct_sales WHERE customer_email IS NOT NULL AND sku IS NOT NULL),
total AS (SELECT count(DISTINCT customer_email) AS customers FROM bought),
per_sku AS (SELECT sku, count(*) AS buyers FROM bought GROUP BY sku),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS buyers
          FROM bought a JOIN bought b ON a.customer_email = b.customer_email AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, p.buyers, a.buyers AS buyers_a, b.buyers AS buyers_b,
       p.buyers::DOUBLE * customers / (a.buyers::DOUBLE * b.buyers) AS lift
FROM pairs p JOIN per_sku a ON a.sku = sku_a JOIN per_sku b ON b.sku = sku_b CROSS JOIN total
WHERE p.buyers * 100 >= customers * {MIN_PERCENT}"""
