"""Products to recommend to each buyer, learned from what shoppers bought together or in turn.

Two products are related when one order holds both, or when a shopper's next order holds the second.
Pairs are made per order and per step to the next order, so a shopper with very many orders adds in
proportion to them.  A shopper's products then vote for their relatives, and popular products fill
the places that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.orders import converting_orders
from clickflow.operators.sequences import consecutive_pairs

#: Relatives kept per product: the model's size, and the most votes that one bought product gives.
RELATIVES = 50


def shopper_orders(events: DataFrame) -> DataFrame:
    """Converting orders of known shoppers with ``items``, the distinct products in them; orders without any are left out."""
    ids = F.filter(F.transform(F.col("m")["products"], lambda p: p["product_id"]), lambda x: x.isNotNull())
    orders = converting_orders(events).where(F.col("user_id").isNotNull())
    return orders.select("user_id", "event_id", "event_time", F.array_distinct(ids).alias("items")).where(F.size("items") > 0)


def _pairs(first: Column | str, then: Column | str) -> Column:
    """All (product, relative) pairs of two arrays of one row, but for a product with itself."""
    pairs = F.transform(first, lambda a: F.transform(then, lambda b: F.struct(a.alias("product"), b.alias("relative"))))
    return F.filter(F.flatten(pairs), lambda p: p["product"] != p["relative"])


def related_products(orders: DataFrame, relatives: int = RELATIVES) -> DataFrame:
    """For each product its strongest ``relatives``: how often they follow it, against how common both are."""
    steps = consecutive_pairs(orders, "user_id", ["event_time", "event_id"], ["items"])
    counted = (
        steps.select(F.inline(F.concat(_pairs("items", "items"), F.coalesce(_pairs("prev_items", "items"), F.array()))))
        .groupBy("product", "relative")
        .agg(F.count("*").alias("times"))
    )
    sold = orders.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("sold"))
    weighed = (
        counted.join(sold, "product")
        .join(sold.select(F.col("product").alias("relative"), F.col("sold").alias("relative_sold")), "relative")
        .select("product", "relative", (F.col("times") / F.sqrt(F.col("sold") * F.col("relative_sold"))).alias("weight"))
    )
    strongest = Window.partitionBy("product").orderBy(F.desc("weight"), "relative")
    return weighed.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= relatives).drop("place")


def best_sellers(orders: DataFrame, n: int) -> DataFrame:
    """The ``n`` products that most orders hold, with their place from 1; ties go to the smaller id."""
    sold = orders.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("sold"))
    top = sold.orderBy(F.desc("sold"), "product").limit(n)
    return top.select("product", F.row_number().over(Window.orderBy(F.desc("sold"), "product")).alias("place"))


def _in_order(place: str, product: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(place, product))), lambda x: x[product])


def recommend(orders: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products for each shopper, none of which the shopper has bought: user_id, rank, product_id.

    ``orders`` are those of ``shopper_orders``.  There are fewer rows only when others bought fewer products.
    The list of best sellers holds ``k`` more than the most products that one shopper has bought, so it can
    fill every place.
    """
    bought = orders.select("user_id", F.explode("items").alias("product")).distinct()
    votes = (
        bought.join(related_products(orders), "product")
        .groupBy("user_id", F.col("relative").alias("product"))
        .agg(F.round(F.sum("weight"), 9).alias("votes"))
        .join(bought, ["user_id", "product"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("votes"), "product")
    chosen = votes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    chosen = chosen.groupBy("user_id").agg(_in_order("place", "product").alias("chosen"))
    owned = bought.groupBy("user_id").agg(F.collect_set("product").alias("owned"))
    most = owned.agg(F.max(F.size("owned"))).first()[0] or 0
    popular = best_sellers(orders, most + k).agg(_in_order("place", "product")).scalar()
    chosen = owned.join(chosen, "user_id", "left").withColumn("chosen", F.coalesce("chosen", F.array().cast("array<bigint>")))
    fill = F.array_except(F.slice(popular, F.lit(1), F.size("owned") + k), F.concat("owned", "chosen"))
    places = F.posexplode(F.slice(F.concat("chosen", fill), 1, k)).alias("place", "product_id")
    return chosen.select("user_id", places).select("user_id", (F.col("place") + 1).alias("rank"), "product_id")


def next_order_hits(orders: DataFrame, k: int = 10) -> DataFrame:
    """How often ``k`` recommendations hold a product of the shopper's next order, next to recommending best sellers to all.

    Holds back the last order of every shopper with at least two and learns from the rest.  One row:
    shoppers, hit_rate, best_seller_hit_rate; the rates are NULL when nobody ordered twice.
    """
    last = orders.groupBy("user_id").agg(
        F.max(F.struct("event_time", "event_id"))["event_id"].alias("last_id"), F.count("*").alias("placed")
    )
    is_held = (F.col("event_id") == F.col("last_id")) & (F.col("placed") > 1)
    marked = orders.join(last, "user_id").withColumn("is_held", is_held)
    earlier = marked.where(~F.col("is_held")).select(*orders.columns)
    asked = marked.where("is_held").select("user_id", F.explode("items").alias("product_id"))
    personal = recommend(earlier, k).select("user_id", "product_id", F.lit(True).alias("personal"))
    sellers = best_sellers(earlier, k).select(F.col("product").alias("product_id"), F.lit(True).alias("seller"))
    hits = asked.join(personal, ["user_id", "product_id"], "left").join(sellers, "product_id", "left")
    per_shopper = hits.groupBy("user_id").agg(F.count("personal").alias("personal"), F.count("seller").alias("seller"))
    return per_shopper.agg(
        F.count("*").alias("shoppers"),
        F.avg((F.col("personal") > 0).cast("int")).alias("hit_rate"),
        F.avg((F.col("seller") > 0).cast("int")).alias("best_seller_hit_rate"),
    )
