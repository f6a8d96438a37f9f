"""Model jobs: shopper clusters, session purchase propensity, a conversion forecast and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import funnel_spec
from clickflow.operators import models
from clickflow.operators import recommendations as rec
from clickflow.sources import storage, tables


def user_clusters_report(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return models.user_clusters(tables.click_events(spark, root), k)


def purchase_propensity_report(spark: SparkSession, root: str) -> DataFrame:
    spec = funnel_spec(tables.funnel_steps(spark, root))
    return models.purchase_propensity(tables.click_events(spark, root), spec)


def conversion_forecast_report(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    return models.conversion_forecast(tables.click_events(spark, root), horizon)


def product_recommendations_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``k`` products for each buyer; how often they are bought next is measured first and written beside them."""
    out = storage.work_dir(spark, "recommendations")
    storage.write_version(rec.shopper_orders(tables.click_events(spark, root)), out, "orders")
    orders = storage.read_latest(spark, out, "orders")
    storage.write_version(rec.next_order_hits(orders, k), out, "next-order-hits")
    return rec.recommend(orders, k)
