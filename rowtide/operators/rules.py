"""Source-table rules, checked over staged rows: column rules, keys and references.

The source database refuses a write that breaks these rules; here each check
returns the rows that would have been refused, so staged data can be screened
before it is captured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.specs import TableSpec


def row_key(spec: TableSpec) -> Column:
    """Key column(s) as text, a composite joined by ','; null parts as empty text."""
    return F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key])


def _violations(spec: TableSpec, present: set[str]) -> list[Column]:
    """One optional struct(column_name, rule) per rule and column."""
    out = []
    for c in spec.columns:
        if c.name not in present:
            continue
        col = F.col(c.name)

        def hit(cond: Column, rule: str, name: str = c.name) -> Column:
            return F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")))

        if not c.nullable:
            out.append(hit(col.isNull(), "not_null"))
        if c.max_bytes is not None:
            out.append(hit(F.octet_length(col) > c.max_bytes, "max_length"))
        if c.width is not None:
            out.append(hit((col >= 10**c.width) | (col <= -(10**c.width)), "numeric_width"))
        if c.name in spec.allowed:
            out.append(hit(~col.isin(*spec.allowed[c.name]), "allowed_values"))
    return out


def broken_rules(rows: DataFrame, spec: TableSpec) -> Column:
    """Every column rule that a row of ``rows`` breaks, as an array of (column_name, rule)."""
    return F.array_compact(F.array(*_violations(spec, set(rows.columns))))


def check_row_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, row_key, column_name, rule) for every broken column rule.

    All rules of a row are tested in one projection and exploded, so the table
    is read once; repeated rows repeat their violations.
    """
    found = rows.select(row_key(spec).alias("row_key"), F.explode(broken_rules(rows, spec)).alias("v"))
    return found.select(F.lit(spec.name).alias("table_name"), "row_key", "v.column_name", "v.rule")


def check_unique(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Key and unique values held by more than one row; rows with a null in the key are ignored."""
    parts = []
    for name, cols in [("primary_key", spec.key), *[("unique_" + "_".join(u), u) for u in spec.unique]]:
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = (
            rows.filter(not_null)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1)
        )
        parts.append(
            counted.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("constraint_name"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "cnt",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(child: DataFrame, spec: TableSpec, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (one row per child row)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    dangling = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return dangling.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(column).alias("fk_column"),
        F.col(column).cast("long").alias("key_value"),
    )
