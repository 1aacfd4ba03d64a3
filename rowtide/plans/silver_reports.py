"""Silver models and the Silver check report, as jobs over a data folder.

Each job reads the change messages and writer schemas under ``data_dir``,
builds the Silver tables it needs from them and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import checks
from rowtide.plans import landing
from rowtide.plans.common import model, models
from rowtide.session import run_folder


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, "stg_orders")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, "stg_products")


def stg_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, "stg_product_categories")


def stg_products_x_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, "stg_products_x_category")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.row_counts(models(spark, data_dir))


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_customer_keys(stg_customers(spark, data_dir))


def silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the customers table, as the catalog has them once it is stored."""
    stored = landing.materialize(spark, stg_customers(spark, data_dir), "stg_customers", landing.SILVER_DATABASE, run_folder(spark, "silver_columns"))
    return checks.list_columns(spark, spark.table(stored))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.status_distribution(stg_orders(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.order_history(stg_orders(spark, data_dir), 1)


def null_fk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.null_fk_orders(stg_orders(spark, data_dir))


def nonpositive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.nonpositive_stock(stg_products(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.price_stats(stg_products(spark, data_dir))


def orphan_link_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_link_products(stg_products_x_category(spark, data_dir), stg_products(spark, data_dir))


def orphan_link_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_link_categories(
        stg_products_x_category(spark, data_dir), stg_product_categories(spark, data_dir)
    )


def duplicate_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_category_names(stg_product_categories(spark, data_dir))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.customer_orders(stg_customers(spark, data_dir), stg_orders(spark, data_dir))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orders_per_customer(stg_customers(spark, data_dir), stg_orders(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.top_customers(stg_customers(spark, data_dir), stg_orders(spark, data_dir), 5)


CHECK_JOBS = {
    "row_counts": row_counts,
    "duplicate_customer_keys": duplicate_customer_keys,
    "silver_columns": silver_columns,
    "status_distribution": status_distribution,
    "order_history": order_history,
    "null_fk_orders": null_fk_orders,
    "nonpositive_stock": nonpositive_stock,
    "price_stats": price_stats,
    "orphan_link_products": orphan_link_products,
    "orphan_link_categories": orphan_link_categories,
    "duplicate_category_names": duplicate_category_names,
    "top_customers": top_customers,
}


def silver_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the twelve checks in order and reports how many rows each returns.

    The Silver tables are built once and persisted for the twelve checks; a
    check that finds rows is reported, never raised.
    """
    built = {name: df.persist() for name, df in models(spark, data_dir).items()}
    c, o = built["stg_customers"], built["stg_orders"]
    p, k, x = built["stg_products"], built["stg_product_categories"], built["stg_products_x_category"]
    results = [
        checks.row_counts(built),
        checks.duplicate_customer_keys(c),
        checks.list_columns(spark, c),
        checks.status_distribution(o),
        checks.order_history(o, 1),
        checks.null_fk_orders(o),
        checks.nonpositive_stock(p),
        checks.price_stats(p),
        checks.orphan_link_products(x, p),
        checks.orphan_link_categories(x, k),
        checks.duplicate_category_names(k),
        checks.top_customers(c, o, 5),
    ]
    counts = [(i + 1, name, df.count()) for i, (name, df) in enumerate(zip(checks.CHECK_ORDER, results))]
    for df in built.values():
        df.unpersist()
    return spark.createDataFrame(counts, "check_no int, check_name string, result_rows bigint")
