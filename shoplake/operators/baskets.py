"""Products that the same users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPANIONS = 10
# Products of one user that one task pairs with all of that user's products.
BLOCK_PRODUCTS = 500


def bought_together(silver: DataFrame, k: int = COMPANIONS, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per product, the ``k`` other products with the most buyers in common.

    Returns ``product_id``, ``rank`` from 1, ``other_product_id`` and
    ``common_buyers``.  A user counts once per product.  Among equals the
    product with fewer buyers in all comes first, since it is the more telling
    one, then the smaller id.

    Each pair of a user's products is counted once, smaller id first, and
    turned around only after counting.  A user with more than ``block``
    products is split over several tasks, and counts are combined in each task
    before they are shuffled, so they grow with the pairs of products on sale
    and not with the users.
    """
    bought = (
        silver.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
        .select("user_id", "product_id").distinct()
    )
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_id")) / F.lit(block)).cast("int")
    split = bought.withColumn("_blocks", blocks)
    one = split.select("user_id", F.col("product_id").alias("_a"), F.pmod(F.xxhash64("product_id"), "_blocks").cast("int").alias("_block"))
    others = split.select("user_id", F.col("product_id").alias("_b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    pairs = (
        one.join(others, ["user_id", "_block"]).filter(F.col("_a") < F.col("_b"))
        .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("common_buyers"))
    )
    both = F.array(
        F.struct(F.col("_a").alias("product_id"), F.col("_b").alias("other_product_id")),
        F.struct(F.col("_b").alias("product_id"), F.col("_a").alias("other_product_id")),
    )
    buyers = bought.groupBy(F.col("product_id").alias("other_product_id")).agg(F.count(F.lit(1)).alias("_buyers"))
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "_buyers", "other_product_id")
    return (
        pairs.select("common_buyers", F.inline(both)).join(buyers, "other_product_id")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("product_id", "rank", "other_product_id", "common_buyers")
    )
