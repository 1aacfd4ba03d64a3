"""Silver models: current state per key and status history, from Bronze records.

Version order is ``(_ingested_at, partition, offset)``, newest last; the message
position breaks ties between changes stamped with the same time. Exact copies of
a message are identical, so they never change which version wins and need no
deduplication here.

Top-1 per key is written as ``row_number() == 1`` over a key window. Spark plans
that as a group limit on both sides of the shuffle, so each map task sends at
most one row per key: a key that holds a large share of all changes (a stock
counter updated all day) costs one row per task in the exchange, not all of its
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = ["_ingested_at", "partition", "offset"]

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "mobile",
    "city",
    "country",
    "created_at",
    "created_by",
    "modified_at",
    "modified_by",
]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_item_id",
    "ordered_quantity",
    "order_status",
    "city",
    "country",
    "street",
    "additional_info",
    "created_at",
    "created_by",
    "modified_at",
    "modified_by",
]
PRODUCT_COLUMNS = [
    "item_id",
    "product_name",
    "quantity",
    "unit_price",
    "created_at",
    "created_by",
    "modified_at",
    "modified_by",
]
CATEGORY_COLUMNS = ["category_id", "category_name", "created_at", "created_by", "modified_at", "modified_by"]
LINK_COLUMNS = ["item_id", "category_id"]


def newest_first(version: list[str] = VERSION) -> list[Column]:
    return [F.col(c).desc() for c in version]


def latest_by_key(records: DataFrame, key: list[str], version: list[str] = VERSION) -> DataFrame:
    """The newest record of each key (null keys form one group)."""
    w = Window.partitionBy(*key).orderBy(*newest_first(version))
    return records.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_deletes(records: DataFrame) -> DataFrame:
    """Keeps records whose _op is not 'delete' (a null _op is dropped too)."""
    return records.filter(F.col("_op") != "delete")


def current_state(records: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Newest record per key, then dropped when it is a delete; a later insert revives a key."""
    latest = drop_deletes(latest_by_key(records, key))
    return latest.select(*columns, F.col("_ingested_at").alias("last_seen_at"))


def stg_customers(records: DataFrame) -> DataFrame:
    return current_state(records, ["customer_id"], CUSTOMER_COLUMNS)


def stg_products(records: DataFrame) -> DataFrame:
    out = current_state(records, ["item_id"], PRODUCT_COLUMNS)
    return out.withColumnRenamed("quantity", "current_stock")


def stg_product_categories(records: DataFrame) -> DataFrame:
    return current_state(records, ["category_id"], CATEGORY_COLUMNS)


def stg_products_x_category(records: DataFrame) -> DataFrame:
    return current_state(records, ["item_id", "category_id"], LINK_COLUMNS)


def stg_orders(records: DataFrame) -> DataFrame:
    """Status history: deletes are dropped first, so a deleted order keeps its
    earlier statuses; then the newest record per (order_id, order_status).
    ``order_created_at`` is the smallest non-null created_at among the kept
    rows of the order."""
    kept = latest_by_key(drop_deletes(records), ["order_id", "order_status"])
    first_created = F.min("created_at").over(Window.partitionBy("order_id"))
    return kept.select(
        *ORDER_COLUMNS,
        F.col("_ingested_at").alias("status_updated_at"),
        first_created.alias("order_created_at"),
    )


# Model name -> (source table, build function).
MODELS = {
    "stg_customers": ("customers", stg_customers),
    "stg_orders": ("orders", stg_orders),
    "stg_products": ("products", stg_products),
    "stg_product_categories": ("product_categories", stg_product_categories),
    "stg_products_x_category": ("products_x_category", stg_products_x_category),
}
