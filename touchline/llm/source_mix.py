"""Mix sources to target weights by a low-discrepancy schedule of token blocks.

Points of the golden-ratio sequence fall on the cumulated target shares and so
deal every run of slots to the sources almost exactly in proportion. Each
source's documents, in a shuffled order, are laid end to end, again and again,
and cut into blocks of equal size; a source's k-th slot takes its k-th block. The
blocks are joined with the documents that they cut through, which tells how much of
each the mix takes and where in the mix it first stands. A last, shorter block brings
each source to its target, however small it is beside the others. Only built-in
functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
ORDER_SEED = 20240229

GOLDEN = 0.6180339887498949
# Fraction of 2**20 golden steps, to keep points exact for large slot numbers.
GOLDEN_LEAP = 0.6180339887498949 * (1 << 20) % 1
SHARE_BINS = 1024


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by chunk and within it. A group may hold any share of the
    rows: only one chunk of it is sorted at a time, after the chunks' own totals
    have been summed up.
    """
    totals = rows.groupBy(F.col(group).alias("_g"), F.col(chunk).alias("_c")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_g", "_c", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(before, (F.col(group) == F.col("_g")) & (F.col(chunk) == F.col("_c")))
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_g", "_c", "_before")
    )


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its rank, size, target and place on the unit interval.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the weights in turn. All sizes together are shared by weight; a
    target stops at ``max_repeats`` times its source's size, and what is over
    goes to the others by weight. The windows here run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(turns, (F.col("rank") - 1) % len(weights) + 1))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))

    # The common level per unit of weight: as sources fill up in the order of cap
    # by weight, the level that the rest would get rises until none is above it.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    full = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ranked.withColumn("_level", (total - full) / rest)
    level = level.withColumn("_level", F.max("_level").over(Window.partitionBy(F.lit(1))))
    shared = level.withColumn("target", F.least("cap", F.col("_level") * F.col("weight")))
    along = Window.orderBy("rank")
    whole = F.sum("target").over(Window.partitionBy(F.lit(1)))
    return shared.select(
        "source",
        "rank",
        "source_size",
        "target",
        F.coalesce(F.try_divide(F.sum("target").over(along) - F.col("target"), whole), F.lit(0.0)).alias("low"),
        F.coalesce(F.try_divide(F.sum("target").over(along), whole), F.lit(0.0)).alias("high"),
    )


def schedule(sources: DataFrame, slots: int, block: int) -> DataFrame:
    """The mix in order: ``slot``, ``rank`` of the source, ``begin`` and ``words``.

    ``begin`` counts from the start of the source's text, which repeats without
    end. A source's blocks follow each other and end at its target, to the nearest
    word. What the slots leave missing there comes after them as one more block.
    """
    spark = sources.sparkSession
    leap, rest = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    point = (leap * F.lit(GOLDEN_LEAP)) % 1 + (rest * F.lit(GOLDEN)) % 1
    points = spark.range(slots).select(F.col("id").alias("slot"), (point % 1).alias("point"))
    points = points.withColumn("bin", F.floor(F.col("point") * SHARE_BINS))
    # Equi-join on a bin of the unit interval; the bounds then single out the source.
    last = F.greatest("high", "low")
    goal = F.round("target").cast("bigint").alias("goal")
    shares = sources.where(F.col("target") > 0).select(
        "rank",
        goal,
        "low",
        F.when(F.col("high") > 1 - 1e-12, 2.0).otherwise(F.col("high")).alias("high"),
        F.explode(F.sequence(F.floor(F.col("low") * SHARE_BINS), F.floor(last * SHARE_BINS))).alias("share_bin"),
    )
    dealt = points.join(
        shares,
        (F.col("bin") == F.col("share_bin")) & (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")),
    ).select("slot", "rank", "goal", F.floor(F.col("slot") / 65536).alias("chunk"), F.lit(block).cast("bigint").alias("block"))
    blocks = running_total(dealt, "rank", "chunk", ["slot"], "block", "begin").where(F.col("begin") < F.col("goal"))
    blocks = stored(blocks.select("slot", "rank", "begin", F.least("block", F.col("goal") - F.col("begin")).alias("words")), "mix-blocks")

    reached = blocks.groupBy("rank").agg(F.sum("words").alias("reached"))
    missing = sources.select("rank", goal).join(reached, "rank", "left").withColumn("reached", F.coalesce("reached", F.lit(0)))
    begins = F.sequence(F.col("reached"), F.col("goal") - 1, F.lit(block).cast("bigint"))
    late = missing.where(F.col("reached") < F.col("goal")).select("rank", "goal", F.posexplode(begins).alias("turn", "begin"))
    words = F.least(F.lit(block), F.col("goal") - F.col("begin"))
    return blocks.unionByName(late.select((F.col("turn") + slots).cast("bigint").alias("slot"), "rank", "begin", words.alias("words")))


def dealt_copies(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, block: int) -> DataFrame:
    """Each document once for every time that its source's text comes round in the mix.

    Adds to ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``start``
    (its place in the source's text) the ``words`` that blocks take from this copy and
    the first ``slot`` that does. A document that is never reached has one row
    without them.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sources = stored(targets(sizes, weights, max_repeats), "mix-sources")
    blocks = schedule(sources, -(-total // block), block).select(
        F.col("rank").alias("_rank"), F.expr(f"begin div {block}").alias("_block"), "slot", "begin", (F.col("begin") + F.col("words")).alias("end")
    )

    sources = sources.select(F.col("source").alias("_source"), "rank", "source_size", "target", F.round("target").cast("bigint").alias("goal"))
    placed = sizes.join(sources, sizes["source"].eqNullSafe(F.col("_source")))
    placed = placed.withColumn("order", F.xxhash64(F.lit(ORDER_SEED), "doc_id"))
    placed = placed.withColumn("part", F.shiftrightunsigned("order", 52))
    placed = running_total(placed, "rank", "part", ["order", "doc_id", "size"], "size", "start")

    rounds = F.when((F.col("size") > 0) & (F.col("start") < F.col("goal")), F.sequence(F.lit(0), F.expr("(goal - start - 1) div source_size")))
    at = F.col("start") + F.col("copy") * F.col("source_size")
    copies = placed.withColumn("copy", F.explode_outer(rounds)).withColumn("from", at).withColumn("to", F.least(F.col("from") + F.col("size"), "goal"))
    pieces = copies.withColumn("block", F.explode_outer(F.expr(f"sequence(from div {block}, (to - 1) div {block})")))
    cut = pieces.join(blocks, (F.col("rank") == F.col("_rank")) & (F.col("block") == F.col("_block")), "left")
    part = F.least("to", "end") - F.greatest("from", "begin")
    same = ["doc_id", "source", "size", "source_size", "target", "start", "copy"]
    whole = cut.where("size > 0").groupBy(*same).agg(F.sum(part).alias("words"), F.min("slot").alias("slot"))
    return whole.unionByName(placed.where("size = 0").select(*same[:-1]), allowMissingColumns=True)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's),
    ``taken``, ``source`` and ``first_slot`` for every row of ``docs``: the words that
    the scheduled blocks take from it, repeats counted, at most ``max_repeats``
    times its size, and the slot of the first of these blocks, null if there is none.
    Each source's words add up to its target, to the nearest word, at every table
    size. Equal input gives equal output. Null and empty texts have size 0 and are
    taken 0 times; a null source is a source; repeated rows are separate documents;
    an empty table gives no rows.
    """
    copies = dealt_copies(docs, weights, max_repeats, block_words)
    same = ["doc_id", "size", "source_size", "target", "source"]
    taken = copies.where("size > 0").groupBy(*same, "start").agg(
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("taken"), F.min("slot").alias("first_slot")
    )
    columns = [*same[:-1], "taken", "source", "first_slot"]
    without = copies.where("size = 0").select(*same, F.lit(0).cast("bigint").alias("taken"), F.col("slot").alias("first_slot"))
    return taken.select(*columns).unionByName(without.select(*columns))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents of a mix, each repeated as often as the mix takes it.

    Documents stay whole. Only the last one of a source can be taken in part; it
    counts from half its words on, and always if it is the source's only one. So a
    source comes within half a document of its target, and none is lost. Columns are
    those of ``docs``. Documents without words are dropped.
    """
    copies = dealt_copies(docs, weights, max_repeats, block_words).where("size > 0 and words > 0")
    counted = copies.where((2 * F.col("words") >= F.col("size")) | ((F.col("start") == 0) & (F.col("copy") == 0)))
    times = counted.groupBy("doc_id", "source", "start").count()
    times = times.groupBy(F.col("doc_id").alias("_id")).agg(F.max("count").cast("int").alias("_times"))
    repeated = docs.join(times, F.col("doc_id") == F.col("_id"))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[F.col(f"`{c}`") for c in docs.columns])
