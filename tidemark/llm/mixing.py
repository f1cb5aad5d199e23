"""Mix sources to target weights, whole and exactly, into equal shards.

Each source gets a target of words, in proportion to its weight and at most ``MOST_PASSES``
times its size. Its documents stand on a line in an order drawn by hash, once for every
pass; the mix takes the line up to the target, so only the last document is cut. The line
is divided into blocks of equal length, and a splitting tree deals the blocks to shards: a
node halves its count vector (blocks by source) by a multivariate hypergeometric draw, as
if all blocks had been shuffled, until each leaf holds one shard's quota of every source.
A shard then draws the next blocks of each source and shuffles its documents by hash.

All draws come from hashes, so reruns agree. Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.base import let, saved, text_of, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 4096
SHARD_LEVELS = 6
#: Runs that each source's line is summed in, so no task holds all of a source.
RUNS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``source``, ``source_size``, ``place`` and ``target``, for ``sizes`` (source, size).

    Sources in code-point order, null last, take the ``weights`` in turn. All targets sum to
    ``share`` times all words. One above its cap stops there, and the others share the
    excess by weight until none is above. Works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    free = lambda column: F.sum(F.when(~F.col("capped"), F.col(column))).over(everything)
    held = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    return (
        per_source.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
        .withColumn("cap", F.col("source_size") * float(MOST_PASSES))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn(
            "capped",
            F.col("cap") * F.sum("weight").over(rest)
            <= (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            * F.col("weight"),
        )
        .withColumn("level", (F.col("budget") - held) / free("weight"))
        .withColumn(
            "target",
            F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")),
        )
        .select("source", "source_size", "place", "target")
    )


def hypergeometric(own: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``own`` items fall among ``drawn`` of ``total``: the quantile at ``chance``.

    Sums the probabilities, up to a common factor, within ten deviations of the mean.
    """
    mean = own * drawn / F.greatest(total, F.lit(1))
    spread = 10 * F.sqrt(mean * (1 - drawn / F.greatest(total, F.lit(1)))) + 10
    low = F.greatest(F.lit(0), own + drawn - total, F.floor(mean - spread)).cast("long")
    high = F.least(own, drawn, F.ceil(mean + spread)).cast("long")
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(None).cast("long").alias("at"))

    def walk(goal: Column | None) -> Column:
        def step(a: Column, k: Column) -> Column:
            summed = a["sum"] + a["p"]
            ratio = (own - k) * 1.0 * (drawn - k) / ((k + 1) * 1.0 * (total - own - drawn + k + 1))
            here = F.lit(None).cast("long") if goal is None else F.when(summed >= goal, k)
            return F.struct(
                (a["p"] * ratio).alias("p"), summed.alias("sum"), F.coalesce(a["at"], here).alias("at")
            )

        return F.aggregate(F.sequence(low, high), start, step)

    found = let(walk(None)["sum"], lambda whole: walk(whole * chance)["at"])
    return F.coalesce(found, high)


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal ``quotas`` (one row: ``blocks``, an array by source) to 2 ** ``levels`` shards.

    Returns ``shard`` and ``blocks``: each shard's exact quota of every source.
    """
    total = lambda blocks: F.aggregate(blocks, F.lit(0).cast("long"), lambda a, x: a + x)
    nodes = quotas.select(F.lit(0).alias("shard"), "blocks")
    for level in range(levels):

        def left_part(blocks: Column) -> Column:
            start = F.struct(
                total(blocks).alias("total"),
                F.floor(total(blocks) / 2).alias("drawn"),
                F.array().cast("array<bigint>").alias("taken"),
            )

            def draw(a: Column, own: Column) -> Column:
                bits = F.xxhash64(F.lit(level), F.col("shard"), F.size(a["taken"]))
                chance = F.pmod(bits, F.lit(1 << 40)) / float(1 << 40)
                return let(
                    hypergeometric(own, a["total"], a["drawn"], chance),
                    lambda n: F.struct(
                        (a["total"] - own).alias("total"),
                        (a["drawn"] - n).alias("drawn"),
                        F.concat(a["taken"], F.array(n)).alias("taken"),
                    ),
                )

            return F.aggregate(blocks, start, draw)["taken"]

        halves = nodes.withColumn("left", left_part(F.col("blocks")))
        right = F.zip_with("blocks", "left", lambda b, n: b - n)
        nodes = halves.select(
            F.inline(
                F.array(
                    F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("blocks")),
                    F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("blocks")),
                )
            )
        )
    return nodes


def mix_sources(
    docs: DataFrame,
    keep: Sequence[str],
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    levels: int = SHARD_LEVELS,
) -> DataFrame:
    """One row per document: the columns ``keep``, and what the mix takes of it.

    ``size`` counts the document's words, ``source_size`` and ``target`` those of its source,
    ``taken`` the words that the mix takes, repeats counted. ``draws`` lists each pass that
    takes any: ``words`` taken, ``shard`` and ``place``, its order in the shard.

    Null and empty texts have no words and are never drawn. A null source is a source of its
    own. Repeated rows count each for itself. An empty table gives an empty one.
    """
    text = text_of()
    sized = saved(
        docs.select(
            F.struct(*keep).alias("row"),
            "source",
            word_count(text).alias("size"),
            F.xxhash64("doc_id", text).alias("key"),
        ).withColumn("run", F.pmod(F.xxhash64("key"), F.lit(RUNS))),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, share).withColumn(
        "quota", F.ceil(F.col("target") / BLOCK_WORDS)
    )
    targets = saved(targets, "mix-targets")
    quotas = targets.agg(F.sort_array(F.collect_list(F.struct("place", "quota"))).alias("q"))
    shards = split_quotas(quotas.select(F.col("q.quota").alias("blocks")), levels)
    ends = (
        shards.select("shard", F.posexplode("blocks").alias("place", "n"))
        .withColumn("end", F.sum("n").over(Window.partitionBy("place").orderBy("shard")))
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )
    so_far = Window.partitionBy("source").orderBy("run")
    plan = targets.join(ends, "place").withColumnRenamed("source", "of_source")
    runs = (
        sized.groupBy("source", "run")
        .agg(F.sum("size").alias("run_size"))
        .withColumn("offset", F.sum("run_size").over(so_far) - F.col("run_size"))
        .join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .select(F.col("source").alias("of_source"), F.col("run").alias("of_run"), "offset",
                "source_size", "target", "ends")
    )
    in_run = Window.partitionBy("source", "run").orderBy("key")
    before = F.sum("size").over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.round("target").cast("long")

    def draw(number: Column) -> Column:
        start = F.col("offset") + F.col("before") + number * F.col("source_size")
        block = F.floor(start / BLOCK_WORDS)
        return F.struct(
            F.greatest(F.lit(0), F.least(F.col("size"), wanted - start)).cast("long").alias("words"),
            F.size(F.filter("ends", lambda end: end <= block)).alias("shard"),
            F.xxhash64("key", number).alias("place"),
        )

    passes = F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), draw)
    return (
        sized.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(
            runs,
            F.col("source").eqNullSafe(F.col("of_source")) & (F.col("run") == F.col("of_run")),
        )
        .withColumn("draws", F.filter(passes, lambda d: d["words"] > 0))
        .select(
            "row.*",
            "size",
            "source_size",
            "target",
            F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"]).alias("taken"),
            "draws",
        )
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: a row for every time that a document is drawn, shard by shard.

    Has the columns of ``docs``. Documents stay whole: the last one of a source's line is
    taken if at least half of its words are, so a source's words miss its target by less
    than one document.
    """
    columns = docs.columns
    draws = mix_sources(docs, columns, **options).select(
        F.struct(*columns).alias("row"),
        F.inline(F.filter("draws", lambda d: 2 * d["words"] >= F.col("size"))),
    )
    return (
        draws.repartition(2**SHARD_LEVELS, "shard")
        .sortWithinPartitions("shard", "place")
        .select("row.*")
    )
