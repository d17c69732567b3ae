"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.overlap import overlapping_sets
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.common import store_of
from tillhouse.plans.facts import sales_facts
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore


def cross_sell_pairs(spark: SparkSession, base: str | Store, least: int = 5) -> DataFrame:
    """Every two products with at least ``least`` common buyers, and how many buyers each has."""
    out = TableStore(spark, run_folder(spark, "cross-selling"))
    pairs = overlapping_sets(sales_facts(store_of(spark, base)), "product_id", "client_id", least, out)
    buyers = out.read("set_members").groupBy("a").agg(F.count(F.lit(1)).alias("buyers"))
    return pairs.join(buyers.toDF("a", "buyers_a"), "a").join(buyers.toDF("b", "buyers_b"), "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("common").alias("buyers"), "buyers_a", "buyers_b")


CROSS_SELL_PAIRS_SQL = WITH_FACTS + """, b AS (SELECT DISTINCT product_id, client_id FROM facts),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers
      FROM b x JOIN b y ON x.client_id = y.client_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, p.buyers, x.buyers AS buyers_a, y.buyers AS buyers_b
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b"""
