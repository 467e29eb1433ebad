"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed, so that a host and all its subdomains form an interval
of sorted keys. Pages and rules are dealt to ranges of keys. Within a range, one pass over the sorted hosts keeps a stack of the
nested rules that are open at each host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martwright.llm.storage import read_table

#: (verdict, host and path). A rule holds for its host and all subdomains, for paths that start with its own.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: The verdict on pages that no rule fits.
DEFAULT_VERDICT = "allow"
#: Pages in a range of keys, on average, and keys that are drawn to find the borders of the ranges.
RANGE_PAGES, BORDER_SAMPLE = 20_000, 20_000
_LAST = "\U0010ffff"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path`` of ``url``; both are empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(F.col("url"), at + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_rules(hosts: list[str], rules: list[tuple[str, int]]) -> Iterator[list[int]]:
    """For each sorted host key, the rules whose keys it starts with, outermost first. Rules are sorted too."""
    stack: list[tuple[str, int]] = []
    at = 0
    for host in hosts:
        while at < len(rules) and rules[at][0] <= host:
            while stack and not rules[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(rules[at])
            at += 1
        while stack and not host.startswith(stack[-1][0]):
            stack.pop()
        yield [rule for _, rule in stack]


def _sweep(pages: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """The innermost fitting rule of each page: the longest host, then the longest path."""
    rules = rules.sort_values(["key", "rule_path"], ignore_index=True)
    own = rules["rule_path"].tolist()
    fits = pd.Series(-1, pages.index)
    hosts = sorted(pages.groupby("key").groups.items())
    for (_, rows), open_ in zip(hosts, open_rules([h for h, _ in hosts], list(zip(rules["key"], rules.index)))):
        if open_:
            inner = open_[::-1]
            paths = pages["path"][rows]
            known = {p: next((r for r in inner if p.startswith(own[r])), -1) for p in paths.unique()}
            fits[rows] = paths.map(known)
    found = rules.reindex(fits)
    return pages[["page_id", "host", "path"]].assign(rule=found["rule"].to_numpy(), verdict=found["verdict"].to_numpy())


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, rule and verdict of each page.

    ``rules`` has ``verdict`` and ``rule`` (host, then a path that starts with ``/``), each rule once; there may be
    millions. Pages of one frequent host are spread over several ranges. ``page_id`` may repeat.
    """
    pages = with_host_and_path(pages.select("page_id", "url")).withColumn("key", _key(F.col("host")))
    rules = rules.select(
        "verdict", "rule", _key(F.substring_index("rule", "/", 1)).alias("key"), F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("rule_path")
    )
    count = pages.count()
    drawn = sorted(r[0] for r in pages.select("key").sample(min(1.0, BORDER_SAMPLE / max(count, 1)), seed=1).collect())
    ranges = max(1, count // RANGE_PAGES)
    borders = F.array(*[F.lit(drawn[i * len(drawn) // ranges]) for i in range(1, ranges)] if drawn else []).cast("array<string>")
    below = F.size(F.filter(borders, lambda b: b < F.col("key")))
    upto = F.size(F.filter(borders, lambda b: b <= F.col("key")))
    # A key that is several borders at once may go to any range between them.
    dealt = pages.withColumn("range", (below + F.pmod(F.xxhash64("page_id", "path"), upto - below + 1)).cast("int"))
    last = F.size(F.filter(borders, lambda b: b <= F.concat("key", F.lit(_LAST))))
    spread = rules.withColumn("range", F.explode(F.sequence(below, last)))
    schema = "page_id long, host string, path string, rule string, verdict string"
    judged = dealt.drop("url").groupBy("range").cogroup(spread.groupBy("range")).applyInPandas(_sweep, schema)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page."""
    return judge_pages(read_table(spark, sf_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
