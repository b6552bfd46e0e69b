"""Mixing sources to target weights by hierarchical budgeting.

Sources hang in a tree, for example domain, language, source. A token budget flows from the
root to the leaves in proportion to the children's weights. A child that cannot use its share
passes the rest to its siblings; only what a whole family cannot use goes up to its parent's
siblings. Each leaf then fills its budget from epochs, each a new seeded order of its
documents: whole epochs first, then the leading documents of one more. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table, read_corpus_table

WORD = r"[^\x20\x09-\x0D]++"
SLICES = 4096  # slices of a leaf's seeded order; only the slice where the budget ends is sorted
LEVELS = ("domain", "lang", "source")
# Share of the budget by tree node; nodes that are not named weigh 1.
TARGETS = {("long",): 2.0, ("long", "en"): 3.0, ("short", "en"): 3.0}


def text_domain(n_tokens: Column, long_from: int = 500) -> Column:
    """The domain of a text by its length: ``long`` or ``short`` form."""
    return F.when(n_tokens >= long_from, "long").otherwise("short")


def _weight(path: list[Column], targets: dict[tuple[str, ...], float]) -> Column:
    weight = F.lit(1.0)
    for names, value in targets.items():
        if len(names) == len(path):
            same = F.lit(True)
            for column, name in zip(path, names, strict=True):
                same = same & column.eqNullSafe(F.lit(name))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float, targets: dict[tuple[str, ...], float], max_epochs: int
) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with ``budget``: tokens each leaf may contribute.

    ``leaves`` has one row per leaf, so the windows below are as small as the tree. A leaf can
    give its tokens ``max_epochs`` times. Leaves under a node of weight 0 or less are left out.
    """
    # What can't be used must not count as room, or its ancestors would hold on to its budget.
    usable = F.lit(True)
    for depth in range(1, len(levels) + 1):
        usable = usable & (_weight([F.col(c) for c in levels[:depth]], targets) > 0)
    tree = leaves.where(usable).withColumn("_share", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, family = list(levels[:depth]), Window.partitionBy(*levels[: depth - 1], F.lit(0))
        nodes = tree.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("room"), F.first("_share").alias("_share"))
        nodes = nodes.withColumn("weight", _weight([F.col(c) for c in path], targets))
        # Children that fill up soonest come first; once one does not fill, neither do the rest.
        order = family.orderBy(F.col("room") / F.col("weight"), *path)
        before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("_share") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
        level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(rest)
        nodes = nodes.withColumn("_level", level).withColumn("_full", F.col("room") <= F.col("_level") * F.col("weight"))
        first_open = F.min(F.when(~F.col("_full"), F.struct(F.col("room") / F.col("weight"), *path, "_level"))).over(family)
        given = F.when(F.col("_full"), F.col("room")).otherwise(F.least("room", first_open["_level"] * F.col("weight")))
        tree = _beside(tree.drop("_share"), nodes.select(*path, given.alias("_share")), path, "inner")
    return tree.withColumnRenamed("_share", "budget")


def _beside(rows: DataFrame, small: DataFrame, levels: Sequence[str], how: str) -> DataFrame:
    """``rows`` with the columns of ``small`` for the same leaf; NULL levels match each other."""
    renamed = small.withColumnsRenamed({c: f"_leaf_{c}" for c in levels})
    same = F.lit(True)
    for c in levels:
        same = same & F.col(c).eqNullSafe(F.col(f"_leaf_{c}"))
    return rows.join(renamed, same, how).drop(*(f"_leaf_{c}" for c in levels))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    targets: dict[tuple[str, ...], float] | None = None,
    budget: float | None = None,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``doc_id``, the levels, ``n_tokens`` and ``copies``: how often each document is used.

    ``docs`` has ``doc_id``, the level columns and ``n_tokens``. Every document is returned;
    ``copies`` is 0 where the budget leaves it out. ``budget`` defaults to the tokens there are.
    A NULL level value is a node of its own. A document without tokens costs nothing and is
    used as often as its place in the order says. Nodes of weight 0 or less are left out.
    """
    tokens = F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    # Counting tokens reads whole texts, so it is done once; what follows reads a few numbers.
    counted = persist_table(docs.select("doc_id", *levels, tokens), "mix-tokens")
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    if budget is None:
        budget = counted.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    shares = leaf_budgets(leaves, levels, budget, TARGETS if targets is None else targets, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    # One row per leaf: cheap to keep, and read several times below.
    plan = persist_table(
        shares.select(*levels, epochs.alias("_epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("_rest")), "mix-plan"
    )
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed), F.coalesce("_epochs", F.lit(0)))
    placed = _beside(counted, plan, levels, "left").withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    sums = placed.groupBy(*levels, "_rest", "_slice").agg(F.sum("n_tokens").alias("n"))
    running = F.sum("n").over(Window.partitionBy(*levels).orderBy("_slice"))
    ends = (
        sums.withColumn("_until", running)
        .where(F.col("_until") > F.col("_rest") + 1e-6)
        .groupBy(*levels)
        .agg(F.min(F.struct("_slice", (F.col("_until") - F.col("n")).alias("before"))).alias("_end"))
    )
    # Written like the plan: Spark then knows that it is small, and the documents are not moved for the join.
    ends = persist_table(ends, "mix-ends")
    cut = _beside(placed, ends, levels, "left")
    last = cut.where(F.col("_slice") == F.col("_end._slice"))
    within = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    last = last.withColumn("_more", F.col("_end.before") + within <= F.col("_rest") + 1e-6)
    others = cut.where(~F.coalesce(F.col("_slice") == F.col("_end._slice"), F.lit(False)))
    others = others.withColumn("_more", F.coalesce(F.col("_slice") < F.col("_end._slice"), F.lit(True)))
    copies = F.when(F.col("_epochs").isNull(), 0).otherwise(F.least(F.col("_epochs") + F.col("_more").cast("int"), F.lit(max_epochs)))
    return last.unionByName(others).select("doc_id", *levels, "n_tokens", copies.cast("int").alias("copies"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id, domain, lang, source, n_tokens`` of documents; a token is a word here."""
    counted = docs.select("doc_id", "lang", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_tokens"))
    return counted.withColumn("domain", text_domain(F.col("n_tokens")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters the training mix.

    Returns ``doc_id, domain, lang, source, n_tokens, copies`` for every document.
    """
    return mix_sources(with_tokens(read_corpus_table(spark, data_dir, "documents")))
