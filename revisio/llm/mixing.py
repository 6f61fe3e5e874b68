"""Mixing sources to target weights by budgets that follow a tree of domains, languages and sources.

A budget of tokens is split among the children of each node by their weights. A child
that cannot use its share leaves the rest to its siblings, and only what all of them
cannot use goes back to the level above. Each leaf then takes documents in a seeded
order, epoch after epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.llm.common import stored
from revisio.tables import load

# Rows that are ordered together when a budget ends among them.
SLICE_ROWS = 2_000

DOCUMENT_WEIGHTS = {
    "domain": {"web": 0.5, "reference": 0.3, "community": 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def share_out(children: DataFrame, budgets: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    All unsaturated children of a parent end at the same budget for each unit of weight.
    """
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy("ratio", "child")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(*parent)
    filled = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    # A child is full when the budget lasts until the level at which it is.
    full = filled + F.col("ratio") * F.sum("weight").over(after) <= F.col("budget")
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return (
        children.withColumn("ratio", ratio)
        .join(budgets, parent)
        .withColumn("full", full)
        .withColumn(
            "budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * left / open_weight)
        )
        .drop("ratio", "full", "weight", "capacity")
    )


def weight_of(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight of a node's name among its siblings; names without one weigh as the smallest that has."""
    named = weights.get(level, {})
    if not named:
        return F.lit(1.0)
    column = F.lit(float(min(named.values())))
    for name, weight in named.items():
        column = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(column)
    return column


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    budget: float | None = None,
    max_epochs: int = 2,
    seed: int = 5,
    key: str = "doc_id",
) -> DataFrame:
    """The documents that meet ``budget`` tokens at the target weights, each with its ``epoch``.

    ``docs`` has ``tokens``, a count for each row; it is read several times, and only names,
    counts and keys ever move. ``levels`` are columns from the top of the tree to its leaves; null
    names are nodes like others. ``weights`` must be above zero. Without ``budget`` as many tokens
    are taken as the table holds. A leaf gives each document at most ``max_epochs`` times, in a new
    order each epoch; it stops with the document that reaches its budget, so it exceeds the budget
    by less than one document. Rows equal in ``key`` and ``tokens`` are taken together. A leaf
    without any token gives nothing.
    """
    names = [f"_{i}" for i in range(len(levels))]
    nodes = {n: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")) for n, c in zip(names, levels, strict=True)}
    keyed = docs.withColumns({"tokens": F.coalesce(F.col("tokens").cast("long"), F.lit(0)), **nodes})
    leaves = stored(
        keyed.groupBy(*names).agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("rows"), *(F.first(c).alias(c) for c in levels)
        ),
        "leaves",
    )
    root = F.lit(None if budget is None else float(budget)).cast("double")
    budgets = leaves.agg(F.coalesce(root, F.sum("supply").cast("double")).alias("budget")).withColumn("_root", F.lit(0))
    tree = leaves.withColumn("_root", F.lit(0))
    for depth, name in enumerate(names):
        parent = ["_root", *names[:depth]]
        children = tree.groupBy(*parent, name).agg(
            (F.sum("supply") * max_epochs).cast("double").alias("capacity"),
            F.first(weight_of(levels[depth], weights)).alias("weight"),
        )
        budgets = share_out(children.withColumn("child", F.col(name)), budgets, parent).drop("child")
    plan = stored(
        leaves.join(budgets.drop("_root"), names)
        .withColumn("full_epochs", F.floor(F.col("budget") / F.greatest("supply", F.lit(1)) + 1e-9))
        .withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("supply"))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS))
        .select(*names, "full_epochs", "rest", "slices"),
        "budgets",
    )
    # An epoch orders a leaf by a hash. Slices of that order are summed up first, so that
    # only the slice in which the budget ends is ever sorted.
    spot = F.xxhash64(F.lit(seed), "full_epochs", key, "tokens")

    def dealt(plan: DataFrame) -> DataFrame:
        return keyed.join(plan, names).withColumn("_spot", spot).withColumn("_slice", F.pmod("_spot", "slices"))

    sums = dealt(plan).groupBy(*names, "_slice").agg(F.sum("tokens").alias("_sum"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .filter("rest > 0 AND _before <= rest AND _before + _sum > rest")
        .select(*names, F.col("_slice").alias("_end"), "_before")
    )
    # In that slice, the sum up to each spot tells the last one that the budget pays for.
    planned = dealt(stored(plan.join(ends, names, "left"), "budget-ends"))
    within = Window.partitionBy(*names).orderBy("_spot").rowsBetween(Window.unboundedPreceding, -1)
    paid = (
        planned.filter("_slice = _end")
        .groupBy(*names, "_spot", "_before", "rest")
        .agg(F.sum("tokens").alias("_sum"))
        .withColumn("_sofar", F.col("_before") + F.coalesce(F.sum("_sum").over(within), F.lit(0)))
        .filter("_sofar < rest")
    )
    last = stored(paid.groupBy(*names).agg(F.max("_spot").alias("_last")), "last-spots")
    partial = F.expr("_slice < _end OR _slice = _end AND _spot <= _last")
    epochs = F.col("full_epochs") + F.when(partial, 1).otherwise(0)
    epoch = F.explode(F.when(epochs > 0, F.sequence(F.lit(1), epochs.cast("int"))))
    return planned.join(last, names, "left").select(*docs.drop("epoch").columns, epoch.alias("epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``domain``, the family that the number of a source belongs to."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1).try_cast("int")
    return docs.withColumn(
        "domain", F.when(number < 8, "web").when(number < 14, "reference").when(number.isNotNull(), "community")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``epoch``, mixed at the standard weights of ``domain``, ``lang`` and ``source`` by ``tokens``."""
    return mix_sources(docs, ["domain", "lang", "source"], DOCUMENT_WEIGHTS)


def word_count() -> Column:
    """Words of the whole text, which stand for its tokens."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).alias("tokens")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the standard mixture takes, in which epoch, and the tokens of each."""
    docs = with_domain(load(spark, folder, "documents"))
    return mix_documents(stored(docs.select("doc_id", "domain", "lang", "source", word_count()), "counted"))
