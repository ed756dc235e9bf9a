"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it. Rates stay as
close to 1 as the targets allow. A document's departure from 1 is charged by its
relative entropy times size / log(1 + size), so long texts are not singled out.
The dual of this convex problem has one unknown for each source, and the rate is
exp(unknown * log(1 + size)), at most ``MOST_COPIES``. Newton's method finds all
unknowns at once; each step is one aggregation. The rates are then rounded to
whole copies, from the largest documents to the smallest, each size making up
for what the larger ones left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.storage import fresh_path, write_table

MOST_COPIES = 3
_SIZES_AT_ONCE = 256
WEIGHTS = (5.0, 2.0, 1.0)
_WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; null has none."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^[\x20\x09-\x0D]+", "")
    return F.length(F.regexp_replace(bare, _WORD, "x")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(key, source_size, target) from ``sizes`` (key, source, source_size), one row a source.

    Sources in order of their code points, null last, take ``weights`` in turn and
    share the words of all. No target exceeds ``MOST_COPIES`` times its source; what
    is over is shared by the others. With sources sorted by how soon they are full,
    the share of one unit of weight is the largest that any of them would leave.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn))
    weighted = weighted.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    fuller = Window.orderBy(F.col("most") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    shared = weighted.withColumn("unit", left / open_weight).withColumn("unit", F.max("unit").over(every))
    return shared.select("key", "source_size", F.least("most", F.col("unit") * F.col("weight")).alias("target"))


def _rate(unknown: str) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.col(unknown) * F.log1p("size")))


def balanced_rates(classes: DataFrame, targets: DataFrame, tolerance: float = 1e-7, steps: int = 60) -> DataFrame:
    """(key, unknown): Newton's method on the dual, kept inside a bracket that shrinks with every step.

    ``classes`` has (key, size, n): how many documents of a source have that size.
    """
    spark = classes.sparkSession
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Every size is at least 1, so a rate is at least 2^unknown; at the upper end all rates are at their limit.
    state = targets.select("key", "target", F.least(F.lit(0.0), F.log2(ratio)).alias("low"),
                           F.lit(1.01).alias("high") * F.log2(F.lit(float(MOST_COPIES))))
    state = state.toDF("key", "target", "low", "high").withColumn("unknown", F.lit(0.0))
    state = write_table(state, fresh_path(spark, "dual"))
    words, rate = F.col("n") * F.col("size"), _rate("unknown")
    slope = F.when(rate < MOST_COPIES, words * rate * F.log1p("size")).otherwise(0.0)
    for _ in range(steps):
        taken = classes.where("size > 0").join(state, "key").groupBy("key", "target", "low", "high", "unknown").agg(
            F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("target")
        step = (taken.withColumn("gap", F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0)))
                .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("unknown")))
                .withColumn("high", F.when(over, F.col("unknown")).otherwise(F.col("high")))
                .withColumn("newton", F.col("unknown") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        better = F.when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        done = F.col("gap") <= tolerance
        step = step.select("key", "target", "low", "high", F.when(done, F.col("unknown")).otherwise(better).alias("unknown"), done.alias("done"))
        step = write_table(step, fresh_path(spark, "dual"))
        state = step.drop("done")
        if step.where("not done").isEmpty():
            break
    return state.select("key", "unknown")


def _whole_copies(classes: DataFrame) -> DataFrame:
    """(key, size, copies): copies of all documents of a size together, from (key, size, n, rate).

    A source's list of sizes stays small whatever the number of documents: k different
    sizes take k * k / 2 words at least. It is worked off in blocks, because Spark copies
    an array to add to it.
    """
    sizes = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "rate"))))
    none = F.array().cast("array<struct<size:bigint,copies:bigint>>")

    def add(state: Column, x: Column) -> Column:
        due = state["due"] + x["n"] * x["rate"] * x["size"]
        copies = F.least(x["n"] * MOST_COPIES, F.greatest(F.lit(0), F.round(due / x["size"]))).cast("long")
        return F.struct((due - copies * x["size"]).alias("due"),
                        F.array_append(state["out"], F.struct(x["size"].alias("size"), copies.alias("copies"))).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["due"].alias("due"), none.alias("out")), add)
        return F.transform(F.array(done), lambda d: F.struct(d["due"].alias("due"), F.array_append(state["out"], d["out"]).alias("out")))[0]

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("sizes") - 1) / _SIZES_AT_ONCE).cast("int")), lambda i: F.slice("sizes", i * _SIZES_AT_ONCE + 1, F.lit(_SIZES_AT_ONCE)))
    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<array<struct<size:bigint,copies:bigint>>>").alias("out"))
    listed = classes.where("size > 0").groupBy("key").agg(sizes.alias("sizes"))
    return listed.select("key", F.explode(F.aggregate(blocks, start, add_block)["out"]).alias("out")).select("key", F.inline("out"))


def _cutoffs(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, size, cutoff): the largest draw among the first ``extra`` documents of a size.

    Documents are counted by ranges of their draw; only the range in which the
    cut falls is sorted.
    """
    split = rows.withColumn("range", F.shiftright("draw", 51))
    counts = split.groupBy("key", "size", "range").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("key", "size").orderBy("range"))
    cut = (counts.withColumn("upto", upto).join(classes.where("extra > 0").select("key", "size", "extra"), ["key", "size"])
           .where("extra <= upto and extra > upto - n").select("key", "size", "range", (F.expr("extra - upto + n")).alias("nth")))
    order = F.row_number().over(Window.partitionBy("key", "size", "range").orderBy("draw"))
    return (split.join(cut, ["key", "size", "range"]).withColumn("order", order).where("order = nth")
            .select("key", "size", F.col("draw").alias("cutoff")))


def _keyed(docs: DataFrame) -> tuple[Column, Column, Column]:
    """(key of the source, number of words, draw) of a document; null is a source of its own."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return key.alias("key"), word_count().alias("size"), F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 1).alias("draw")


def mix_plan(rows: DataFrame) -> DataFrame:
    """How often to take the documents of each source and size, from a written table (key, source, size, draw).

    Returns (key, size, source_size, target, base, cutoff): a document is taken
    ``base`` times, and once more if its draw is at most ``cutoff``.
    """
    spark = rows.sparkSession
    classes = write_table(rows.groupBy("key", "source", "size").agg(F.count("*").alias("n")), fresh_path(spark, "sizes"))
    sizes = classes.groupBy("key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = write_table(source_targets(sizes), fresh_path(spark, "targets"))
    rated = classes.join(balanced_rates(classes, targets), "key", "left").withColumn("rate", _rate("unknown"))
    whole = classes.select("key", "size", "n").join(_whole_copies(rated), ["key", "size"], "left").fillna(0, ["copies"])
    whole = write_table(whole.selectExpr("key", "size", "copies div n as base", "copies % n as extra"), fresh_path(spark, "copies"))
    return write_table(whole.drop("extra").join(_cutoffs(rows, whole), ["key", "size"], "left").join(targets, "key"), fresh_path(spark, "mix"))


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (key, size, draw, …) with the plan's columns and ``copies``."""
    more = F.coalesce(F.col("draw") <= F.col("cutoff"), F.lit(False)).cast("long")
    return rows.join(plan, ["key", "size"]).withColumn("copies", F.col("base") + more)


def mix_report(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; sizes are in words.

    ``taken`` is what the mix takes of the document, repeats counted: never more
    than ``MOST_COPIES`` times its size. Texts without words, null ones included,
    take nothing. Reruns on the same rows agree. Rows that repeat both id and text
    are taken equally often.
    """
    rows = write_table(docs.select("doc_id", "source", *_keyed(docs)), fresh_path(docs.sparkSession, "mix_rows"))
    taken = _taken(rows, mix_plan(rows.select("key", "source", "size", "draw")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their own columns."""
    spark = docs.sparkSession
    slim = write_table(docs.select("source", *_keyed(docs)), fresh_path(spark, "mix_rows"))
    plan = mix_plan(slim)
    whole = docs.select(F.struct("*").alias("doc"), *_keyed(docs))
    copies = _taken(whole, plan).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
