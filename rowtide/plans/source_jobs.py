"""Jobs over the staged source tables: rule checks, snapshots and bulk changes.

The staged tables hold rows as the source database (or a nightly extract) has
them. The rule checks report rows the source would refuse; the change jobs
compute the next version of a table as a set, the way the source's own
statements and triggers would leave it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changes as CH
from rowtide.operators import rules
from rowtide.plans.common import model
from rowtide.session import run_folder, stored
from rowtide.sources.tables import read_table
from rowtide.specs import CUSTOMERS, ORDERS, TABLES

# Staged table -> source table it stands for.
STAGED = {
    "shop_customers": "customers",
    "shop_orders": "orders",
    "shop_products": "products",
    "shop_categories": "product_categories",
    "shop_product_links": "products_x_category",
}
ORDER_KEY = ["order_id"]


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {TABLES[src].name: read_table(spark, data_dir, name) for name, src in STAGED.items()}


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [rules.check_row_rules(df, TABLES[t]) for t, df in _staged(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [rules.check_unique(df, TABLES[t]) for t, df in _staged(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    parts = []
    for child in ("orders", "products_x_category"):
        spec = TABLES[child]
        for column, parent, parent_column in spec.foreign_keys:
            parts.append(rules.check_foreign_key(staged[child], spec, column, staged[parent], parent_column))
    return reduce(DataFrame.unionByName, parts)


def capture_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """c/u/d events between two nightly order extracts."""
    old = read_table(spark, data_dir, "shop_orders")
    new = read_table(spark, data_dir, "shop_orders_next")
    return CH.capture_changes(old, new, ORDER_KEY)


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    old = read_table(spark, data_dir, "shop_orders")
    return CH.apply_changes(old, capture_order_changes(spark, data_dir), ORDER_KEY)


# Clock and user the order jobs stamp with.
ORDER_CLOCK = dt.datetime(2025, 3, 28, 0, 0, 0)
AUDIT_CLOCK = dt.datetime(2025, 3, 28, 12, 0, 0)
AUDIT_USER = "APP"
# Columns an order insert supplies; the rest come from column defaults.
ORDER_INSERT_COLUMNS = ["order_id", "customer_id", "product_item_id", "ordered_quantity", "city", "country", "street"]


def apply_order_defaults(spark: SparkSession, data_dir: str, clock: dt.datetime = ORDER_CLOCK) -> DataFrame:
    old = read_table(spark, data_dir, "shop_orders").select("order_id")
    new = read_table(spark, data_dir, "shop_orders_next")
    placed = new.join(old, "order_id", "left_anti").select(*ORDER_INSERT_COLUMNS)
    defaults = {
        "order_status": F.lit("PENDING"),
        "created_by": F.lit("SYSTEM"),
        "created_at": CH.ts_ntz(clock),
        "additional_info": F.lit(None).cast("string"),
        "modified_at": F.lit(None).cast("timestamp_ntz"),
        "modified_by": F.lit(None).cast("string"),
    }
    return CH.apply_defaults(placed, defaults, ORDERS.column_names)


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    events = capture_order_changes(spark, data_dir)
    return CH.stamp_audit(events, ORDER_KEY, CH.ts_ntz(AUDIT_CLOCK), AUDIT_USER)


def assign_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "shop_customers")
    order = [F.col(c).asc_nulls_first() for c in ("created_at", "email", "customer_id", "first_name", "last_name")]
    numbered = CH.assign_keys(rows, order, start=1)
    return numbered.select("new_id", "customer_id", "email", "created_at")


def next_key(table: DataFrame, key: str) -> int:
    return int(table.agg(F.coalesce(F.max(key), F.lit(0)) + 1).first()[0])


def _set_aside(judged: DataFrame, job: str) -> DataFrame:
    """Stores the rows with a reason in ``refused`` and returns the others."""
    judged.filter(F.size("refused") > 0).write.parquet(f"{run_folder(judged.sparkSession, job)}/refused")
    return judged.filter(F.size("refused") == 0).drop("refused")


def _reason(condition: Column, column: str, rule: str) -> Column:
    """An array with one (column_name, rule), or an empty one."""
    found = F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
    return F.array_compact(F.array(F.when(condition, found)))


def insert_orders(spark: SparkSession, data_dir: str, clock: dt.datetime = AUDIT_CLOCK) -> DataFrame:
    """The order table with the newly placed orders appended under fresh ids.

    Orders that break a column rule or refer to no customer or product are stored
    aside with all their reasons and use up no id.
    """
    old = read_table(spark, data_dir, "shop_orders")
    placed = apply_order_defaults(spark, data_dir)
    judged = placed.withColumn("refused", rules.broken_rules(placed, ORDERS))
    staged = _staged(spark, data_dir)
    for column, parent, parent_column in ORDERS.foreign_keys:
        keys = staged[parent].select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
        judged = judged.join(keys, column, "left").withColumn("refused", F.concat("refused", _reason(F.col("_known").isNull(), column, "foreign_key"))).drop("_known")
    accepted = _set_aside(stored(judged, "placed-orders"), "insert_orders")
    numbered = CH.assign_keys(accepted, [F.col("order_id")], start=next_key(old, "order_id"))
    stamped = numbered.withColumns({"order_id": F.col("new_id"), "created_at": CH.ts_ntz(clock), "created_by": F.lit(AUDIT_USER)})
    return old.select(*ORDERS.column_names).unionByName(stamped.select(*ORDERS.column_names))


def insert_customers(spark: SparkSession, data_dir: str, clock: dt.datetime = AUDIT_CLOCK) -> DataFrame:
    """The customer table with the sign-ups appended under fresh ids.

    A sign-up that breaks a column rule, or whose email a customer or an earlier
    accepted sign-up has, is stored aside with its reasons.
    """
    old = read_table(spark, data_dir, "shop_customers")
    signups = read_table(spark, data_dir, "signups").dropDuplicates(["signup_id"])
    taken = old.select("email").filter("email is not null").distinct().withColumn("_taken", F.lit(True))
    judged = signups.join(taken, "email", "left").withColumn("refused", F.concat(rules.broken_rules(signups, CUSTOMERS), _reason(F.col("_taken"), "email", "unique")))
    judged = stored(judged.drop("_taken"), "signups")
    first = judged.filter(F.size("refused") == 0).groupBy("email").agg(F.min("signup_id").alias("signup_id")).withColumn("_first", F.lit(True))
    judged = judged.join(first, ["email", "signup_id"], "left")
    later = (F.size("refused") == 0) & F.col("_first").isNull()
    accepted = _set_aside(judged.withColumn("refused", F.concat("refused", _reason(later, "email", "unique"))).drop("_first"), "insert_customers")
    numbered = CH.assign_keys(accepted, [F.col("signup_id")], start=next_key(old, "customer_id"), out="customer_id")
    none = F.lit(None)
    stamped = numbered.withColumns(
        {"created_at": CH.ts_ntz(clock), "created_by": F.lit(AUDIT_USER), "modified_at": none.cast("timestamp_ntz"), "modified_by": none.cast("string")}
    )
    return old.select(*CUSTOMERS.column_names).unionByName(stamped.select(*CUSTOMERS.column_names))


def insert_products_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver products with the staged products appended under new ids, and everyone's categories.

    New ids continue after the largest current item id, in the order of the
    staged item id; each staged link is re-pointed to the new id of its
    product. ``source_item_id`` is the id a new product was staged with, null for
    products that were there before.
    """
    current = stored(model(spark, data_dir, "stg_products"), "current-products")
    staged = read_table(spark, data_dir, "shop_products")
    order = [F.col(c).asc_nulls_first() for c in ("item_id", "product_name", "quantity", "unit_price", "created_at")]
    numbered = CH.assign_keys(staged, order, start=next_key(current, "item_id"), out="new_item_id")

    def with_categories(products: DataFrame, links: DataFrame) -> DataFrame:
        per_item = links.filter("category_id is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("category_id")).alias("category_ids"))
        return products.join(per_item, "item_id", "left").withColumn("category_ids", F.coalesce("category_ids", F.array().cast("array<int>")))

    before = with_categories(current, model(spark, data_dir, "stg_products_x_category"))
    added = with_categories(numbered, read_table(spark, data_dir, "shop_product_links"))
    values = ["product_name", "quantity", "unit_price", "created_at", "created_by", "category_ids"]
    return (
        before.withColumnRenamed("current_stock", "quantity")
        .select("item_id", F.lit(None).cast("long").alias("source_item_id"), *values)
        .unionByName(added.select(F.col("new_item_id").alias("item_id"), F.col("item_id").alias("source_item_id"), *values))
    )


def restock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds summed warehouse restocks to current stock; repeats of a request apply once."""
    products = model(spark, data_dir, "stg_products")
    requests = read_table(spark, data_dir, "restocks").dropDuplicates(["restock_id"])
    per_item = (
        requests.filter(F.col("added_stock").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("added_stock").alias("_added"), F.max("requested_at").alias("_last"))
    )
    joined = products.join(per_item, "item_id", "left")
    return joined.select(
        "item_id",
        F.when(F.col("_added").isNull(), F.col("current_stock"))
        .otherwise((F.col("current_stock") + F.col("_added")).cast("int"))
        .alias("current_stock"),
        F.coalesce(F.col("_last"), F.col("modified_at")).alias("modified_at"),
    )


def move_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's city set to that of their latest move (ties to the larger move id)."""
    customers = model(spark, data_dir, "stg_customers")
    moves = read_table(spark, data_dir, "customer_moves")
    latest = moves.groupBy("customer_id").agg(
        F.max_by(F.struct("city", "moved_at"), F.struct("moved_at", "move_id")).alias("_move")
    )
    joined = customers.join(latest, "customer_id", "left")
    moved = F.col("_move").isNotNull()
    return joined.select(
        "customer_id",
        F.when(moved, F.col("_move.city")).otherwise(F.col("city")).alias("city"),
        F.when(moved, F.col("_move.moved_at")).otherwise(F.col("modified_at")).alias("modified_at"),
    )


LIFECYCLE = [("PENDING", "PROCESSING"), ("PROCESSING", "SHIPPED"), ("SHIPPED", "DELIVERED")]


def advance_order_status(spark: SparkSession, data_dir: str, cap: int = 3) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    return CH.advance_status(orders, LIFECYCLE, cap)


def cancel_orders(spark: SparkSession, data_dir: str, cap: int = 1) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "order_status")
    chosen = orders.filter(F.col("order_status").isin("PENDING", "PROCESSING")).orderBy("order_id").limit(cap)
    return chosen.select("order_id", F.col("order_status").alias("old_status"), F.lit("CANCELLED").alias("new_status"))


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the key checks and the cancellation step return.
DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, 'primary_key' AS constraint_name, CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS cnt
FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers', 'unique_email', email, COUNT(*)
FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'orders', 'primary_key', CAST(order_id AS VARCHAR), COUNT(*)
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'primary_key', CAST(item_id AS VARCHAR), COUNT(*)
FROM shop_products WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_categories', 'primary_key', CAST(category_id AS VARCHAR), COUNT(*)
FROM shop_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products_x_category', 'primary_key', CAST(item_id AS VARCHAR) || ',' || CAST(category_id AS VARCHAR), COUNT(*)
FROM shop_product_links WHERE item_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY item_id, category_id HAVING COUNT(*) > 1
"""

DANGLING_REFERENCES_SQL = """
SELECT 'orders' AS table_name, 'customer_id' AS fk_column, o.customer_id AS key_value
FROM shop_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'orders', 'product_item_id', o.product_item_id
FROM shop_orders o WHERE o.product_item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.item_id = o.product_item_id)
UNION ALL
SELECT 'products_x_category', 'item_id', l.item_id
FROM shop_product_links l WHERE l.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.item_id = l.item_id)
UNION ALL
SELECT 'products_x_category', 'category_id', CAST(l.category_id AS BIGINT)
FROM shop_product_links l WHERE l.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_categories c WHERE c.category_id = l.category_id)
"""

FIRST_CANCELLATION_SQL = """
SELECT order_id, order_status AS old_status, 'CANCELLED' AS new_status
FROM shop_orders WHERE order_status IN ('PENDING', 'PROCESSING')
ORDER BY order_id LIMIT 1
"""
