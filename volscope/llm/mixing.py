"""Mix sources to target weights, to the word.

Every document gets a hash-random key. Within a source the documents are taken
in the order of their keys until the source's budget is used up; a budget above
the source's size repeats whole passes over it first. How many words come
before a document is a prefix sum in two steps: over equal ranges of the key,
and within each range. So no task sorts a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volscope.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents, about, in one range of keys.
RANGE_ROWS = 50_000


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """`sources` (source, source_size) with the words that each should give.

    Together they give `share` times all words, dealt by weight. None gives more
    than `most` times its size; what it can't give goes to the others by weight.
    `weights` are dealt to the sources in turn, in the order of their names, a
    null name last. One row per source is all that is ordered here.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sources.select("*", place.alias("place"), weight.alias("weight"), (most * F.col("source_size")).alias("top"))
    # Sources reach their top in the order of top / weight. `level` is what a
    # weight of one gives if exactly the sources before this one are at theirs.
    full_at = F.col("top") / F.col("weight")
    order = Window.orderBy(full_at, "place")
    used = F.coalesce(F.sum("top").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    level = ranked.withColumn("level", (total - used) / left)
    level = level.withColumn("level", F.max(F.when(F.col("level") < full_at, F.col("level"))).over(Window.partitionBy()))
    target = F.least(F.col("top").cast("double"), F.col("weight") * F.col("level"))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2
) -> DataFrame:
    """How many words of each document go into the mix: doc_id, source, size
    (its words), source_size, target (see `source_targets`) and taken.

    The words taken from a source add up to its target, rounded. The last
    document taken may be cut. A null or empty text has size 0; documents
    without a source form one of their own. The same rows give the same mix;
    other columns play no part.
    """
    sizes = docs.select(
        "doc_id", "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("key"),
    )
    sizes = stored(sizes, "document-sizes")
    ranges = sizes.count() // RANGE_ROWS + 1
    place = F.least(F.floor((F.col("key") / 2.0**64 + 0.5) * ranges), F.lit(ranges - 1))
    sizes = sizes.withColumn("range", place)

    parts = sizes.groupBy("group", "range").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sources = parts.groupBy("group").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumn(
        "group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("group", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets.drop("source"), "group")

    within = Window.partitionBy("group", "range").orderBy("key", "doc_id", "size")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = sizes.withColumn("upto", upto).join(starts, ["group", "range"])
    budget, whole = F.round("target").cast("long"), F.col("source_size")
    passes = F.when(whole > 0, F.floor(budget / F.greatest(whole, F.lit(1)))).otherwise(0)
    rest = budget - passes * whole
    last = F.least("size", rest - F.col("before") - F.col("upto") + F.col("size"))
    taken = F.col("size") * passes + F.greatest(last, F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
