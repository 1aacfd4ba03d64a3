"""Declared shape of the five captured shop tables.

A table spec drives every stage: the conform step types row images by it, Bronze
is written with it, the Silver models take their keys from it and the rule
checks read their limits from it. Adding a keyed table means adding a spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "long", "int", "decimal", "string", "timestamp"
    nullable: bool = True
    max_bytes: int | None = None  # text length limit in UTF-8 bytes
    width: int | None = None  # numeric digits limit (-10^width < x < 10^width)

    @property
    def spark_type(self) -> T.DataType:
        return {
            "long": T.LongType(),
            "int": T.IntegerType(),
            "decimal": T.DecimalType(10, 2),
            "string": T.StringType(),
            "timestamp": T.TimestampNTZType(),
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str  # lower-case table name, as used in Bronze paths
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    allowed: dict = field(default_factory=dict)  # column -> allowed values

    @property
    def topic_table(self) -> str:
        return self.name.upper()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _audit() -> tuple[Column, ...]:
    return (
        Column("created_at", "timestamp", nullable=False),
        Column("created_by", "string", nullable=False, max_bytes=50),
        Column("modified_at", "timestamp"),
        Column("modified_by", "string", max_bytes=50),
    )


# The five order statuses the source table allows, in lifecycle order.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")

CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        Column("customer_id", "long", nullable=False),
        Column("first_name", "string", nullable=False, max_bytes=50),
        Column("last_name", "string", nullable=False, max_bytes=50),
        Column("email", "string", nullable=False, max_bytes=100),
        Column("mobile", "string", max_bytes=20),
        Column("city", "string", max_bytes=50),
        Column("country", "string", max_bytes=50),
    )
    + _audit(),
    key=("customer_id",),
    unique=(("email",),),
)

ORDERS = TableSpec(
    name="orders",
    columns=(
        Column("order_id", "long", nullable=False),
        Column("customer_id", "long", nullable=False),
        Column("product_item_id", "long", nullable=False),
        Column("ordered_quantity", "int", nullable=False, width=5),
        Column("order_status", "string", nullable=False, max_bytes=20),
        Column("city", "string", max_bytes=50),
        Column("country", "string", max_bytes=50),
        Column("street", "string", max_bytes=100),
        Column("additional_info", "string", max_bytes=500),
    )
    + _audit(),
    key=("order_id",),
    foreign_keys=(
        ("customer_id", "customers", "customer_id"),
        ("product_item_id", "products", "item_id"),
    ),
    allowed={"order_status": ORDER_STATUSES},
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        Column("item_id", "long", nullable=False),
        Column("product_name", "string", nullable=False, max_bytes=200),
        Column("quantity", "int", nullable=False, width=5),
        Column("unit_price", "decimal", nullable=False, width=8),
    )
    + _audit(),
    key=("item_id",),
)

PRODUCT_CATEGORIES = TableSpec(
    name="product_categories",
    columns=(
        Column("category_id", "int", nullable=False, width=5),
        Column("category_name", "string", nullable=False, max_bytes=100),
    )
    + _audit(),
    key=("category_id",),
)

PRODUCTS_X_CATEGORY = TableSpec(
    name="products_x_category",
    columns=(
        Column("item_id", "long", nullable=False),
        Column("category_id", "int", nullable=False, width=5),
    ),
    key=("item_id", "category_id"),
    foreign_keys=(
        ("item_id", "products", "item_id"),
        ("category_id", "product_categories", "category_id"),
    ),
)

TABLES: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, ORDERS, PRODUCTS, PRODUCT_CATEGORIES, PRODUCTS_X_CATEGORY)
}

# Topic prefix of the change topics: <prefix>.<SCHEMA>.<TABLE>.
TOPIC_PREFIX = "cdc.APP"


def topic_for(table: str) -> str:
    return f"{TOPIC_PREFIX}.{TABLES[table].topic_table}"


# Columns Bronze adds to every row image.
BRONZE_META = T.StructType(
    [
        T.StructField("_op", T.StringType(), True),
        T.StructField("_ingested_at", T.TimestampType(), True),
        T.StructField("_partition", T.IntegerType(), True),
        T.StructField("_offset", T.LongType(), True),
    ]
)


def bronze_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + list(BRONZE_META.fields))
