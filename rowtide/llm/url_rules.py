"""Allow and block rules for web addresses, looked up by their rarest word.

A list may hold very many patterns, and almost none of them fits a given address.
Every pattern is therefore filed under one of the words that each address it fits
must contain: the one found in the fewest addresses of the table. An address
fetches the patterns filed under its own words, and only those are tried as
regular expressions.

Patterns are written as in common filter lists:

* ``||example.com/en/`` fits the host ``example.com`` and its subdomains where the path starts with ``/en/``;
* ``^`` stands for characters other than letters and digits, or for either end of the address;
* ``*`` stands for anything; every other character stands for itself.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import configure
from rowtide.sources.tables import read_table

HOST = "||"
WORD = "[A-Za-z0-9]+"
#: Rules that one list may hold. A copy of the list goes to every task, so this bounds its size.
MOST_RULES = 1_000_000

#: Sites by host and start of path; they come before all patterns below.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Words that stand for gambling, adult content, sham pharmacies, link farms and advertising.
UNWANTED = ("adult", "ads", "adserver", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")
RULES = {HOST + site: verdict for site, verdict in SITES.items()} | {f"^{word}^": "block" for word in UNWANTED}


def expression(rule: str) -> str:
    """The regular expression of a rule, to be searched in host and path. Hosts are lower-cased; other patterns ignore case."""
    start, body, end = (r"\A(?:[^/]*\.)?", rule[len(HOST) :], "") if rule.startswith(HOST) else ("(?ai)", rule, "")
    if body.startswith("^"):
        start, body = start + "(?<![A-Za-z0-9])", body[1:]
    if body.endswith("^"):
        body, end = body[:-1], "(?![A-Za-z0-9])"
    special = {"*": "(?s:.*)", "^": "[^A-Za-z0-9]+"}
    return start + "".join(special.get(c) or re.escape(c) for c in re.sub(r"\*+", "*", body)) + end


def literal_words(rule: str) -> set[str]:
    """Lower-cased words that stand whole in every address the rule fits: those that no ``*`` and no open end can lengthen."""
    body = "/" + rule[len(HOST) :] if rule.startswith(HOST) else "*" + rule
    return {w.lower() for w in re.findall(f"(?<![A-Za-z0-9*]){WORD}(?![A-Za-z0-9*])(?!$)", body)}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_counts(addresses: DataFrame, words: list[str]) -> dict[str, int]:
    """How many addresses contain each of ``words``; counted by Spark over all rows, one row per word comes back."""
    wanted = addresses.sparkSession.createDataFrame([(w,) for w in words], "word string")
    found = F.array_distinct(F.transform(F.regexp_extract_all("address", F.lit(WORD), F.lit(0)), F.lower))
    counts = addresses.select(F.explode(found).alias("word")).join(F.broadcast(wanted), "word").groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def index_by_rarest_word(rules: Mapping[str, str], counts: Mapping[str, int]) -> dict[str, list[str]]:
    """Rules by the word they are filed under. Those without a literal word stand under the empty one and are always tried."""
    index: dict[str, list[str]] = {}
    for rule in rules:
        word = min(literal_words(rule), key=lambda w: (counts.get(w, 0), w), default="")
        index.setdefault(word, []).append(rule)
    return index


def _best_rule(addresses: pd.Series, index: dict[str, list[str]]) -> pd.Series:
    """The rule that decides each address: host rules before others, then the longest, then the first in order."""
    compiled: dict[str, re.Pattern] = {}

    def fits(rule: str, address: str) -> bool:
        if rule not in compiled:
            compiled[rule] = re.compile(expression(rule))
        return compiled[rule].search(address) is not None

    def best(address: str) -> str | None:
        words = {w.lower() for w in re.findall(WORD, address)} | {""}
        candidates = [rule for word in words & index.keys() for rule in index[word]]
        candidates.sort(key=lambda rule: (not rule.startswith(HOST), -len(rule), rule))
        return next((rule for rule in candidates if fits(rule, address)), None)

    return addresses.map(best)


def judge_addresses(pages: DataFrame, rules: Mapping[str, str], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each address, the ``rule`` that decides it and the ``verdict``.

    ``rules`` maps patterns to verdicts. Host rules (``||``) come before all
    others; among several of a kind the longest wins. Where none fits, ``rule``
    is null and the verdict is ``otherwise``. All columns and rows stay; columns of
    ``pages`` with one of the four names are replaced. An address that is null or
    lacks ``://`` has an empty host and path.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"a list may hold {MOST_RULES} rules, not {len(rules)}")
    spark = configure(pages.sparkSession)
    words = sorted(set().union(*map(literal_words, rules)))
    rows = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    address = F.concat("host", "path")
    shared = spark.sparkContext.broadcast((index_by_rarest_word(rules, word_counts(rows.select(address.alias("address")), words)), dict(rules)))

    def decide(addresses: pd.Series) -> pd.DataFrame:
        index, verdicts = shared.value
        rule = _best_rule(addresses, index)
        return pd.DataFrame({"rule": rule, "verdict": rule.map(lambda r: verdicts.get(r, otherwise))})

    decision = F.pandas_udf(decide, "rule string, verdict string")(address)
    return rows.withColumns({"rule": decision["rule"], "verdict": decision["verdict"]})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page of ``data_dir``, the site rule behind it, and any other pattern found."""
    judged = judge_addresses(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES)
    site = F.col("rule").startswith(HOST)
    return judged.select(
        "page_id", "host", "path", F.when(site, F.ltrim("rule", F.lit("|"))).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("pattern")
    )
