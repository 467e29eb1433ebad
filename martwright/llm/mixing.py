"""Mixing sources to target weights with token budgets that flow down a tree.

Leaves of the tree are (domain, language, source). A node's budget is split among its children by weight.
A child that lacks tokens takes what it has; its siblings share the rest, and only
what all of them together can't hold goes to other branches.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from martwright.llm.storage import read_table, stored

LEVELS = ("domain", "lang", "source")
#: Relative weights of the children of each node, by level; names that aren't listed weigh ``OTHER``.
WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"web": 5, "reference": 3, "community": 2},
    "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
    "source": {},
}
OTHER = 1.0
#: Domains of sources by the number in their names; all other sources are from the web.
DOMAINS = {"reference": range(10, 15), "community": range(15, 20)}
#: Tokens to select, as a share of all tokens there are.
BUDGET_SHARE = 0.8
#: How often a document may be selected.
MAX_EPOCHS = 2
#: Parts of a leaf's random order. Only the part in which a budget ends is sorted.
SLICES = 4096


def domain_of(source: Column) -> Column:
    number = F.regexp_extract(source, "([0-9]{1,9})$", 1).try_cast("int")
    named = F.coalesce(*[F.when(number.isin(list(numbers)), F.lit(name)) for name, numbers in DOMAINS.items()])
    return F.coalesce(named, F.lit("web"))


def split_budget(budget: float, weights: list[float], capacities: list[float]) -> list[float]:
    """Shares of ``budget`` by weight, none above its capacity; what is short goes to the others."""
    shares = [0.0] * len(weights)
    open_ = [i for i, (w, c) in enumerate(zip(weights, capacities)) if w > 0 and c > 0]
    while open_:
        each = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if capacities[i] <= each * weights[i]]
        for i in full or open_:
            shares[i] = capacities[i] if full else each * weights[i]
            budget -= shares[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return shares


def leaf_budgets(leaves: pd.DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]]) -> pd.DataFrame:
    """``leaves`` (the levels and ``capacity``) with the ``budget`` of each."""
    if leaves.empty:
        return leaves.assign(budget=0.0)

    def descend(rows: pd.DataFrame, budget: float, levels: tuple[str, ...]) -> pd.Series:
        if not levels:
            return pd.Series(budget, rows.index)
        children = [x for _, x in rows.groupby(levels[0], dropna=False)]
        own = [weights[levels[0]].get(x[levels[0]].iloc[0], OTHER) for x in children]
        shares = split_budget(budget, own, [float(x["capacity"].sum()) for x in children])
        return pd.concat([descend(x, share, levels[1:]) for x, share in zip(children, shares)])

    return leaves.assign(budget=descend(leaves, budget, LEVELS))


def select_mixture(
    docs: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Selected documents: doc_id, the three levels, n_tokens (words) and epoch, counted from 0.

    Each leaf goes through its documents in a new random order in each epoch, until its budget ends; a
    document that would exceed it isn't taken. A document chosen in several epochs has a row for each.
    Needs doc_id (unique), text, lang and source. Null languages and sources are leaves of their
    own; documents without words cost nothing and are always in epoch 0 of a leaf that has a budget. The leaves, one row
    per combination of levels, are the only thing that the driver sees.
    """
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), ""))
    sizes = stored(docs.select("doc_id", domain_of(F.col("source")).alias("domain"), "lang", "source", words.cast("long").alias("n_tokens")), "sizes")
    totals = sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")).toPandas()
    budgets = leaf_budgets(totals.assign(capacity=totals["tokens"] * max_epochs), budget_share * float(totals["tokens"].sum()), weights)
    rows = [
        (*[None if pd.isna(x) else x for x in leaf[:3]], epoch, max(0.0, min(float(leaf[3]), leaf[4] - epoch * float(leaf[3]))))
        for leaf in budgets[[*LEVELS, "tokens", "budget"]].itertuples(index=False)
        for epoch in range(max_epochs)
        if leaf[4] > epoch * float(leaf[3]) or (epoch == 0 and leaf[3] == 0)
    ]
    wanted = docs.sparkSession.createDataFrame(rows, "domain string, lang string, source string, epoch int, budget double")
    same = [sizes[c].eqNullSafe(wanted[c]) for c in LEVELS]
    # One row per leaf and epoch, so its size doesn't grow with the documents.
    drawn = sizes.join(F.broadcast(wanted), same[0] & same[1] & same[2]).select(
        "doc_id", *[sizes[c] for c in LEVELS], "n_tokens", "epoch", "budget", F.xxhash64(F.lit(seed), "epoch", "doc_id").alias("draw")
    )
    drawn = drawn.withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int"))
    leaf = [*LEVELS, "epoch"]
    slices = drawn.groupBy(*leaf, "budget", "slice").agg(F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = stored(slices.withColumn("before", before), "slices")
    whole = slices.where(F.col("before") + F.col("tokens") <= F.col("budget")).select(*leaf, "slice")
    last = slices.where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("tokens") > F.col("budget"))).select(*leaf, "slice", "before")

    def of(parts: DataFrame) -> DataFrame:
        on = (drawn["slice"] == parts["slice"]) & (drawn["epoch"] == parts["epoch"])
        for c in LEVELS:
            on = on & drawn[c].eqNullSafe(parts[c])
        return drawn.join(parts, on).select(*[drawn[c] for c in drawn.columns], *[parts[c] for c in parts.columns if c == "before"])

    in_order = Window.partitionBy(*leaf, "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = of(last).withColumn("upto", F.col("before") + F.sum("n_tokens").over(in_order)).where("upto <= budget")
    columns = ["doc_id", *LEVELS, "n_tokens", "epoch"]
    return of(whole).select(*columns).unionByName(cut.select(*columns))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The selected documents in the columns of ``docs``, each once for every epoch that selected it."""
    chosen = select_mixture(docs, **options).select(F.col("doc_id").alias("_doc_id"))
    return docs.join(chosen, docs["doc_id"] == chosen["_doc_id"]).select(*[docs[c] for c in docs.columns])


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The selection from all documents."""
    return select_mixture(read_table(spark, sf_dir, "documents"))
