"""Fill-in-the-middle training texts: a text's middle is moved behind what stands before and after it.

Texts are cut between units, a word with the white space before it. One regular
expression, ``(unit)*``, matches the whole text and keeps the end of every
repetition, so a single match gives the number of units and both cuts. Which
texts change, where they are cut and in which order their parts stand follows
from a digest of their ids; a rerun or another partitioning changes nothing.
"""

from __future__ import annotations

from functools import partial

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import configure
from rowtide.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
CUTS = "units long, head long, tail long"


def _cuts(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Per text: its number of units, and the code points before the earlier and the later cut."""
    whole = regex.compile(f"({UNIT})*")
    rows = []
    for t, a, b in zip(text, one, two, strict=True):
        ends = whole.fullmatch(t).ends(1)
        low, high = sorted((int(a) % (len(ends) + 1), int(b) % (len(ends) + 1)))
        rows.append((len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0))
    return pd.DataFrame(rows, columns=["units", "head", "tail"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Moves the middle of about ``percent`` of 100 texts to their end.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``, ``suffix_first`` of 100 changed texts: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    * ``plain``: the text as it is, without lengths. Empty texts and texts that
      hold a mark themselves are always plain.

    A null text is empty. Equal ids draw alike, and a null id draws as an empty
    one. Any part may be empty. A text is matched whole, which takes about 150
    bytes of memory for each of its units.
    """
    configure(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    cut = F.pandas_udf(_cuts, CUTS)
    rows = rows.withColumn("cut", cut("text", "draw0", "draw1")).select("*", "cut.*")

    text = F.col("text")
    taken = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when(taken | (F.col("draw2") % 100 >= percent), "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.substring(text, F.lit(1), F.col("head"))
    middle = F.substring(text, F.col("head") + 1, F.col("tail") - F.col("head"))
    suffix = F.substring(text, F.col("tail") + 1, F.length(text))
    before, after = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix)
    changed = F.concat(F.when(F.col("form") == "psm", F.concat(before, after)).otherwise(F.concat(after, before)), F.lit(MIDDLE), middle)
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.when(moved, F.col("head")).alias("prefix_chars"),
        F.when(moved, F.col("tail") - F.col("head")).alias("middle_chars"),
        F.when(moved, changed).otherwise(text).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from; the marks can't stand inside its parts."""
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    middle_at, second_at = F.locate(MIDDLE, output), F.instr(output, second)
    first = F.substring(output, F.lit(4), second_at - 4)
    other = F.substring(output, second_at + 3, middle_at - second_at - 3)
    middle = F.substring(output, middle_at + 3, F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, other)).otherwise(F.concat(other, middle, first))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``data_dir`` as a fill-in-the-middle text: its form, its cuts, and digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    sha = partial(F.sha2, numBits=256)
    digests = [sha(F.col("output").cast("binary")).alias("output_sha256"), sha(original_text(F.col("output"), F.col("form")).cast("binary")).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
