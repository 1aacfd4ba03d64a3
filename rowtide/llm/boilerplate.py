"""Lines that a site repeats on many of its pages.

A line's frequency is relative to its site: the pages of the host that contain it,
divided by all pages of the host. Lines above a ratio are taken out of every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.tables import free_name
from rowtide.session import stored
from rowtide.sources.tables import read_table


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def repeated_lines(docs: DataFrame, host: str, text: str, ratio: float, least: int) -> DataFrame:
    """Per host, the hashes of lines found on more than ``ratio`` of its pages, and on ``least`` pages at least.

    A page counts once for a line however often it repeats it, and counts are
    added up before they are shuffled, so a busy host or a line found everywhere
    is never gathered. A host has at most (lines per page / ratio) such lines.
    """
    pages = docs.select(F.col(host).alias("_host"), F.col(text).alias("_text")).filter("_host is not null")
    totals = stored(pages.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages")), "host-pages")
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("_text")), lambda line: F.trim(line) != ""), _key))
    found = pages.select("_host", F.explode(keys).alias("_line")).groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_on"))
    often = found.filter(F.col("_on") >= least).join(totals, "_host").filter(F.col("_on") > ratio * F.col("_pages"))
    return stored(often.groupBy("_host").agg(F.collect_list("_line").alias("_repeated")), "repeated-lines")


def without_repeated_lines(docs: DataFrame, host: str = "host", text: str = "text", ratio: float = 0.1, least: int = 3) -> DataFrame:
    """``docs`` with the repeated lines of each host taken out of ``text``; other columns and the row count stay.

    The ratio decides on hosts of every size; ``least`` only keeps a line that two
    pages of a small host share by chance. Lines are compared without blanks at
    their ends; empty lines stay. Null text
    stays null, a page that had only repeated lines becomes empty, and rows
    without a host are left alone. Repeated rows are pages of their own.
    """
    site, lines = free_name(docs, "site"), free_name(docs, "repeated")
    often = repeated_lines(docs, host, text, ratio, least).toDF(site, lines)
    joined = docs.join(often, F.col(host) == F.col(site), "left")
    kept = F.array_join(F.filter(_lines(F.col(text)), lambda line: ~F.array_contains(lines, _key(line))), "\n")
    cleaned = F.when(F.col(lines).isNull(), F.col(text)).otherwise(kept)
    return joined.select(*[cleaned.alias(c) if c == text else F.col(c) for c in docs.columns])


def page_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block element."""
    hidden = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>", "")
    blocks = F.regexp_replace(hidden, r"(?i)<\s*/?\s*(address|article|aside|blockquote|br|div|dd|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(blocks, r"<[^>]*>", ""), r"(?<![ \t\r\f])[ \t\r\f]*+\n\s*", "\n")


def cleaned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page in ``data_dir`` without its site's repeated lines, and how many lines went."""
    pages = read_table(spark, data_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    texts = pages.select("page_id", F.when(host != "", host).alias("host"), page_lines(F.col("html")).alias("text"), F.lit(0).alias("n_lines"))
    texts = stored(texts.withColumn("n_lines", F.size(_lines(F.col("text")))), "page-texts")
    cleaned = without_repeated_lines(texts)
    left = F.when(F.col("text") == "", 0).otherwise(F.size(_lines(F.col("text"))))
    return cleaned.select("page_id", "host", F.col("n_lines").cast("long"), (F.col("n_lines") - left).cast("long").alias("n_dropped"), "text")
