"""Mixing sources to target weights with exact block quotas, in DataFrame operations only.

Each source's documents are spread over blocks by a hash.  The number of
blocks a source gives to the mix is its quota.  A splitting tree divides the
quotas among the output shards: at each node a multivariate hypergeometric
draw says how many blocks of every source go left, as if all blocks had been
shuffled and cut in two.  Each shard then receives disjoint runs of each
source's permuted blocks and is shuffled on its own.

The tree works on counts (a few hundred per source), whatever the data's size.
A document longer than an average block is a block of its own.  Blocks that no
longer fit are passed over, and single documents of these fill the last gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmetrics.llm.common import stored
from newsmetrics.operators.common import broadcast_if_bounded

#: Blocks of a large source.
BLOCKS = 512
#: Documents of a small source's block.
BLOCK_ROWS = 64
SHARDS = 16
#: A document is taken so many times at most.
MOST_COPIES = 3

_WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source its size and target: all sizes shared by weight, none above the cap.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  With
    sources ordered by cap per weight, the capped ones come first, and a
    running sum gives the share per weight that is left for the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = (sources.withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
               .withColumn("cap", MOST_COPIES * F.col("source_size")))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    share = left / F.sum("weight").over(after)
    sources = sources.withColumn("share", share).withColumn("free", F.col("cap") / F.col("weight") > F.col("share"))
    common = F.min_by(F.when(F.col("free"), F.col("share")), F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "source_no")))
    sources = sources.withColumn("share", common.over(Window.partitionBy()))
    target = F.when(F.col("free"), F.col("weight") * F.col("share")).otherwise(F.col("cap").cast("double"))
    return sources.select("source_no", "source", "source_size", "rows", target.alias("target"))


def _draw_left(quotas: Column, left: Column, total: Column, seed: Column) -> Column:
    """How many blocks of each source a shuffled deck of ``total`` has among its first ``left``."""
    def one(state: Column, quota: Column) -> Column:
        def card(urn: Column, i: Column) -> Column:
            hit = F.pmod(F.xxhash64(seed, quota["source_no"], i), urn["rest"]) < urn["left"]
            return F.struct((urn["left"] - hit.cast("long")).alias("left"), (urn["rest"] - 1).alias("rest"))
        urn = F.aggregate(F.sequence(F.lit(1).cast("long"), quota["blocks"]), F.struct(state["left"].alias("left"), state["rest"].alias("rest")), card)
        taken = F.struct(quota["source_no"].alias("source_no"), (state["left"] - urn["left"]).alias("blocks"))
        return F.struct(urn["left"].alias("left"), urn["rest"].alias("rest"), F.concat(state["taken"], F.array(taken)).alias("taken"))

    start = F.struct(left.cast("long").alias("left"), total.cast("long").alias("rest"),
                     F.expr("CAST(array() AS array<struct<source_no:int,blocks:bigint>>)").alias("taken"))
    return F.aggregate(quotas, start, one)["taken"]


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Divide (source_no, blocks) among shards of equal size: (source_no, shard, blocks)."""
    item = F.struct(F.col("source_no").cast("int").alias("source_no"), F.col("blocks").cast("long").alias("blocks"))
    nodes = quotas.where("blocks > 0").agg(F.array_sort(F.collect_list(item)).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    wide = shards
    while wide > 1:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
        left = F.floor(total * (middle - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1)))
        nodes = nodes.withColumn("taken", _draw_left(F.col("quotas"), left, total, F.hash(F.lit(seed), "low", "high")))
        kept = F.zip_with("quotas", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), (q["blocks"] - t["blocks"]).alias("blocks")))
        some = lambda c: F.filter(c, lambda q: q["blocks"] > 0)
        halves = F.array(F.struct("low", middle.alias("high"), some(F.col("taken")).alias("quotas")),
                         F.struct(middle.alias("low"), "high", some(kept).alias("quotas")))
        nodes = nodes.select(F.explode(halves).alias("n")).select("n.*").where("high > low")
        wide = -(-wide // 2)
    return nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("q.source_no", "shard", "q.blocks")


def _fitting_blocks(blocks: DataFrame) -> DataFrame:
    """Go through each source's permuted blocks and take every one that still fits into ``rest``.

    Adds ``extra`` (whether the block is taken) and ``room``, the words that its source still lacks.
    """
    item = F.struct("place", "block", F.col("words").cast("double").alias("words"))
    sources = blocks.groupBy("source_no").agg(F.first("times").alias("times"), F.first("rest").cast("double").alias("rest"), F.array_sort(F.collect_list(item)).alias("blocks"))

    def step(state: Column, b: Column) -> Column:
        fits = (state["room"] > 0) & (b["words"] <= state["room"])
        return F.struct(F.when(fits, state["room"] - b["words"]).otherwise(state["room"]).alias("room"),
                        F.when(fits, F.concat(state["taken"], F.array(b["block"]))).otherwise(state["taken"]).alias("taken"))

    end = F.aggregate("blocks", F.struct(F.col("rest").alias("room"), F.expr("CAST(array() AS array<bigint>)").alias("taken")), step)
    found = sources.withColumn("end", end).select("source_no", "times", "end", F.explode("blocks").alias("b"))
    return found.select("source_no", "times", "b.place", "b.block", F.array_contains("end.taken", F.col("b.block")).alias("extra"), F.col("end.room").alias("room"))


def _closing_sizes(left: DataFrame, seed: int) -> DataFrame:
    """How many documents of which sizes fill the room of each source, sizes in random order.

    Afterwards the room is smaller than any document that is left.
    """
    sizes = left.where("size > 0 AND size <= room").groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("n"), F.first("room").alias("room"))
    sources = sizes.groupBy("source_no").agg(F.first("room").alias("room"), F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "source_no", "size").alias("place"), "size", "n"))).alias("sizes"))

    def step(state: Column, s: Column) -> Column:
        n = F.least(s["n"], F.floor(state["room"] / s["size"]))
        more = F.concat(state["picks"], F.array(F.struct(s["size"].alias("size"), n.alias("picks"))))
        return F.struct((state["room"] - n * s["size"]).alias("room"), F.when(n > 0, more).otherwise(state["picks"]).alias("picks"))

    start = F.struct("room", F.expr("CAST(array() AS array<struct<size:bigint,picks:bigint>>)").alias("picks"))
    return sources.select("source_no", F.inline(F.aggregate("sizes", start, step)["picks"]))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How often each document enters the mix, and in which output shards.

    Returns one row per input row: ``id_col``, ``size`` in words,
    ``source_size``, ``target`` (words wanted from its source), ``copies``,
    ``taken`` (``size * copies``) and ``shards`` (one entry per copy).  Null
    and empty texts have size 0 and come along with their block; a null
    source is a source of its own.  A source without any word has target 0 and
    stays out of the mix.  The plan depends only on the rows and
    ``seed``, not on how they are partitioned.  An empty table gives none.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_size(F.col(text_col)).alias("size"),
                               F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "mix-sizes")
    sources = stored(source_targets(sized), "mix-sources")
    whole = F.least(F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)), F.lit(MOST_COPIES)).alias("whole")
    blocks = F.least(F.ceil(F.col("rows") / BLOCK_ROWS), F.lit(BLOCKS)).alias("spread")
    known = sources.select("source_no", F.col("source").alias("name"), "source_size", "target", whole, blocks)
    placed = sized.join(broadcast_if_bounded(known), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    alone = F.col("size") * F.col("spread") > F.col("source_size")
    placed = placed.withColumn("block", F.when(alone, F.col("spread") + F.pmod("draw", F.lit(1 << 60))).otherwise(F.pmod("draw", "spread")))

    keys = ["source_no", "block"]
    cut = placed.groupBy(*keys).agg(F.sum("size").alias("words"), F.first("whole").alias("times"), (F.first("target") - F.first("whole") * F.first("source_size")).alias("rest"))
    cut = _fitting_blocks(cut.withColumn("place", F.xxhash64(F.lit(seed), "source_no", "block")))
    cut = cut.withColumn("rank", F.row_number().over(Window.partitionBy("source_no").orderBy(F.desc("extra"), "place", "block")) - 1)
    cut = cut.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("source_no")))
    cut = stored(cut, "mix-blocks")
    quotas = cut.groupBy("source_no").agg((F.sum("times") + F.count_if("extra")).alias("blocks"))
    ends = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    runs = split_quotas(quotas, shards, seed).withColumn("end", ends).groupBy("source_no").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("runs"))
    units = F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES)), lambda c: c * F.col("n") + F.col("rank"))
    shard_of = F.transform(units, lambda u: F.get(F.filter("runs", lambda r: r["end"] > u), F.lit(0))["shard"])
    cut = stored(cut.join(runs, "source_no", "left").select(*keys, "room", "extra", shard_of.alias("dealt")), "mix-runs")
    placed = placed.join(cut, keys)

    picks = stored(_closing_sizes(placed.where("NOT extra"), seed), "mix-closing")
    placed = placed.join(broadcast_if_bounded(picks.withColumn("extra", F.lit(False))), ["source_no", "size", "extra"], "left")
    drawn = F.row_number().over(Window.partitionBy("source_no", "size").orderBy("draw", "id"))
    # Documents that fill the gap come without a block, so each goes to a shard of its own.
    single = F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES)), lambda c: F.when(c < F.col("whole"), F.get("dealt", c)).otherwise(F.pmod("draw", F.lit(shards)).cast("int")))
    edge = placed.where("picks IS NOT NULL").withColumn("extra", drawn <= F.col("picks")).withColumn("dealt", single)
    rest = placed.where("picks IS NULL")
    copies = (F.col("whole") + F.col("extra").cast("int")).cast("int")
    return rest.unionByName(edge).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (F.col("size") * copies).alias("taken"), F.slice("dealt", F.lit(1), copies).alias("shards"))


def mixed_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as planned, dealt to shards and shuffled within them.

    Keeps the columns of ``docs``.  Rows that repeat an identifier all follow
    the plan of one of them.
    """
    dealt = plan.groupBy(F.col(id_col).alias("__id")).agg(F.max("shards").alias("__shards"))
    rows = docs.join(dealt, docs[id_col].eqNullSafe(F.col("__id")))
    rows = rows.withColumn("__shard", F.explode("__shards")).withColumn("__order", F.xxhash64(F.lit(seed), "__shard", id_col))
    return rows.repartition("__shard", F.pmod("__order", F.lit(64))).sortWithinPartitions("__shard", "__order").select(*docs.columns)
