"""Mix sources to target weights by budgeting down a tree, such as domain, language, source.

The token budget flows from the root to the leaves in proportion to the
weights. A node never gets more than its texts can supply in the allowed
number of epochs; what it cannot take goes to its siblings first, and only if
they are full too does their parent take less and its own siblings more.
Each leaf then reads its texts in a seeded random order, epoch after epoch,
until its tokens are spent. In the last epoch it passes over texts that are
larger than the tokens left and goes on with those that fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.inputs import free_name, read_table, stored, tokenizer_path
from keyledger.llm.word_tokens import count_by_words
from keyledger.session import new_run_dir

Weights = Mapping[str, Mapping[str, float]]

VOCABULARY = "byte_bpe_50k.json"

# Texts with more than this part of their leaf's tokens are placed one by one; there are fewer than 200 in a leaf.
LARGE_PART = 200


def _name(level: str) -> Column:
    return F.coalesce(F.col(level).cast("string"), F.lit(""))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, budget: float | Column,
                 max_epochs: int) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves`` of the columns ``levels``, ``tokens``.

    A node's weight among its siblings is ``weights[level][name]``, or 1.
    """
    room = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    root = room.agg(F.sum("room").alias("room"), F.sum("tokens").alias("all_tokens"))
    total = budget if isinstance(budget, Column) else F.lit(float(budget))
    given = root.select(F.least(total, F.col("room")).alias("given"))
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        named = weights.get(level, {})
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        nodes = room.groupBy(*here).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        nodes = nodes.join(given, above) if above else nodes.crossJoin(F.broadcast(given))  # one row
        # Fill siblings in the order in which a rising level of tokens per weight fills them up.
        fills_at = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0)
        order = Window.partitionBy(*above).orderBy("fills_at", level)
        nodes = nodes.withColumn("fills_at", fills_at)
        full_before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still_open = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("water", F.when(still_open > 0, (F.col("given") - full_before) / still_open).otherwise(0.0))
        # The first sibling that the water does not fill sets the level of all after it.
        open_water = F.min(F.when(F.col("water") < F.col("fills_at"), F.struct("fills_at", level, "water"))).over(
            Window.partitionBy(*above))
        share = F.least(F.col("room"), F.col("weight") * F.coalesce(open_water["water"], F.lit(float("inf"))))
        given = nodes.select(*here, F.when(F.col("room") > 0, share).otherwise(0.0).alias("given"))
    return leaves.join(given, list(levels)).withColumnRenamed("given", "budget")


def _read_in_order(rest: Column, pieces: Column) -> Column:
    """Spend ``rest`` tokens on ``pieces`` in their order: large texts, and stretches of small ones without a ``turn``.

    Gives the stretch in which the small texts stop and the tokens left
    there, the large texts passed over, and the smallest of these.
    """
    start = F.struct(
        rest.alias("left"), F.lit(None).cast("long").alias("stretch"), F.lit(0).cast("long").alias("left_there"),
        F.array().cast("array<bigint>").alias("passed"), F.lit(None).cast("struct<tokens:bigint,turn:bigint>").alias("least"))

    def read(s: Column, x: Column) -> Column:
        fits, small = x["tokens"] <= s["left"], x["turn"].isNull()
        stops, passes = ~fits & small & s["stretch"].isNull(), ~fits & ~small
        return F.struct(
            # What a stretch leaves over is less than a small text, so no large one fits after it.
            F.when(fits, s["left"] - x["tokens"]).when(small, F.lit(0).cast("long")).otherwise(s["left"]).alias("left"),
            F.when(stops, x["stretch"]).otherwise(s["stretch"]).alias("stretch"),
            F.when(stops, s["left"]).otherwise(s["left_there"]).alias("left_there"),
            F.when(passes, F.concat(s["passed"], F.array(x["turn"]))).otherwise(s["passed"]).alias("passed"),
            F.when(passes, F.least(s["least"], F.struct(x["tokens"].alias("tokens"), x["turn"].alias("turn"))))
            .otherwise(s["least"]).alias("least"))

    return F.aggregate(pieces, start, read)


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Weights, budget_share: float = 1.0,
        max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        tokens_col: str | None = None, epochs_col: str = "n_epochs") -> DataFrame:
    """The rows of ``docs`` that the mixture reads, with a new column ``epochs_col``: how often it reads each.

    ``levels`` names the tree from the top down and says how to find a row's
    place; null counts as an empty name. The budget is ``budget_share`` of all
    tokens. ``tokens_col`` names a column with each row's number of tokens;
    without it, the texts are encoded once to count them. In its last epoch a
    leaf passes over texts larger than the tokens left, if they hold more than
    a two-hundredth of its tokens; the first smaller one that does not fit ends
    the epoch. It reads the smallest text passed over after all if that brings
    it nearer to its budget.
    Empty and null texts have no tokens and are read in every epoch that comes
    to them. Rows with the same id are read together. All columns are kept.
    """
    run = new_run_dir(docs.sparkSession, "mixing")
    names = [free_name(docs, f"_level_{i}") for i in range(len(levels))]
    own = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values(), strict=True)}
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11)
    place = F.struct(*[c.alias(n) for n, c in own.items()], turn.alias("turn"))
    if tokens_col:
        counted = docs.select(place.alias("place"), F.coalesce(F.col(tokens_col), F.lit(0)).alias("n_tokens"))
    else:
        counted = count_by_words(docs.select(place.alias("place"), text_col), tokenizer_path(VOCABULARY), "place", text_col)
    rows = stored(counted.groupBy("place").agg(F.sum("n_tokens").alias("tokens")).select("place.*", "tokens"), f"{run}/tokens")

    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    leaves = stored(leaves, f"{run}/leaves")
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, by_name, budget_share * total, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1))
    rest = F.greatest(F.round(F.col("budget") - F.col("epochs") * F.col("tokens")).cast("long"), F.lit(0))
    plan = stored(plan.withColumn("epochs", epochs).select(
        *names, "epochs", rest.alias("rest"), F.col("tokens").alias("leaf_tokens"), F.ceil(F.sqrt("n")).alias("stretches")),
        f"{run}/epochs")

    # What the last epoch reads: sum stretches of each leaf's order first, then look into one stretch.
    stretch = F.floor(F.col("turn") / F.lit(float(1 << 53)) * F.col("stretches"))
    large = F.col("tokens") * LARGE_PART > F.col("leaf_tokens")
    placed = rows.join(plan.where("rest > 0"), names).withColumns({"stretch": stretch, "large": F.when(large, F.col("turn"))})
    pieces = placed.groupBy(*names, "rest", "stretch", "large").agg(F.sum("tokens").alias("tokens"))
    pieces = pieces.groupBy(*names, "rest").agg(F.sort_array(F.collect_list(
        F.struct("stretch", F.col("large").alias("turn"), "tokens"))).alias("pieces"))
    ends = pieces.select(*names, _read_in_order(F.col("rest"), F.col("pieces")).alias("end")).select(*names, "end.*")
    nearer = F.col("least.tokens") < 2 * F.col("left")
    ends = stored(ends.withColumn("passed", F.when(nearer, F.array_remove("passed", F.col("least.turn"))).otherwise(F.col("passed")))
                  .select(*names, "stretch", "left_there", "passed"), f"{run}/ends")
    within = Window.partitionBy(*names).orderBy("turn")
    stops = (placed.where("large is null").join(ends.drop("passed"), [*names, "stretch"])
             .withColumn("upto", F.sum("tokens").over(within))
             .where("upto > left_there").groupBy(*names).agg(F.min("turn").alias("stop")))
    plan = plan.join(ends.select(*names, "passed"), names, "left").join(stops, names, "left")
    plan = stored(plan.select(*names, "epochs", "stop", "passed"), f"{run}/stops")

    leaf = free_name(docs, "_leaf")
    joined = docs.withColumns(own).join(plan.select(*names, F.struct("epochs", "stop", "passed").alias(leaf)), names)
    stop, passed = F.col(leaf)["stop"], F.array_contains(F.col(leaf)["passed"], turn)
    again = F.coalesce(turn < stop, F.lit(True)) & F.coalesce(~passed, F.lit(False))
    read = F.col(leaf)["epochs"] + again.cast("long")
    return joined.where(read > 0).select(*[F.col(f"`{c}`") for c in docs.columns], read.alias(epochs_col))


# Shares of the languages in the mixture; any other language counts as the smallest.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def corpus_levels() -> dict[str, Column]:
    """Domain (a source's name without its number), language, source."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the mixture reads, and how often, without their texts."""
    docs = read_table(spark, tables_dir, "documents").select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    counted = count_by_words(docs, tokenizer_path(VOCABULARY), "row").select("row.*", "n_tokens")
    counted = stored(counted, f"{new_run_dir(spark, 'token-counts')}/documents")
    return mix(counted, corpus_levels(), {"lang": LANGUAGE_WEIGHTS}, tokens_col="n_tokens")
