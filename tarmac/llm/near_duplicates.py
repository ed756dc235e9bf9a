"""Near-duplicate documents by SimHash distance.

A fingerprint is cut into seven blocks of bits. Fingerprints that differ in at
most four of 64 bits agree in at least three blocks. An index on blocks therefore
finds every such pair: its entries are the 35 choices of three blocks with the bits
there, 27 or 28 of them, so that few fingerprints meet by chance. Most entries hold
one fingerprint and are dropped after one shuffle; candidate pairs of the others are
verified by their bit distance. Equal fingerprints are joined before, so a large group
of copies is one row of the index; a large group of near copies is joined through a
few of its members, not pair by pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.fingerprints import with_fingerprint
from tarmac.sources.storage import fresh_path, write_table

MAX_BITS = 4

#: (first bit, number of bits) of every block; each bit that differs spoils one of them at most.
BLOCKS = [(0, 10), *((10 + 9 * i, 9) for i in range(6))]


def _near() -> Column:
    """Whether ``a`` and ``b`` differ in few enough bits."""
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS


def _entry(number: int, blocks: tuple[tuple[int, int], ...]) -> Column:
    """The bits of ``simhash`` in these blocks side by side, after the number of the choice."""
    entry = F.lit(number).cast("long")
    for first, bits in blocks:
        own = F.shiftrightunsigned("simhash", first).bitwiseAND(F.lit((1 << bits) - 1))
        entry = F.shiftleft(entry, bits).bitwiseOR(own)
    return entry


def shared_entries(fingerprints: DataFrame) -> DataFrame:
    """(entry, a): every fingerprint under each choice of blocks that it shares with another one.

    The joins on entries are merge joins: the index is many times larger than the table it
    comes from, by which Spark would judge whether it can be broadcast.
    """
    spark = fingerprints.sparkSession
    choices = combinations(BLOCKS, len(BLOCKS) - MAX_BITS)
    entries = F.explode(F.array(*[_entry(k, blocks) for k, blocks in enumerate(choices)]))
    spread = fingerprints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "simhash")
    index = spread.select(entries.alias("entry"), F.col("simhash").alias("a")).repartition("entry")
    shared = index.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    return index.join(shared.hint("merge"), "entry", "left_semi")


def _links_to_centres(index: DataFrame) -> DataFrame:
    """Pairs (a, b) at most four bits apart in which ``b`` is the one fingerprint drawn for an index entry.

    There is one pair at most for each fingerprint and choice of blocks, however large the group.
    """
    centres = index.groupBy("entry").agg(F.min_by("a", F.xxhash64("a")).alias("b"))
    return index.join(centres.hint("merge"), "entry").where((F.col("a") != F.col("b")) & _near()).select("a", "b").distinct()


def _links_between_groups(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) of groups with fingerprints at most four bits apart; ``roots`` (node, root) tells the groups.

    Only index entries that hold more than one group are joined with themselves.
    """
    grouped = index.join(roots.withColumnRenamed("node", "a").hint("merge"), "a", "left").select("entry", "a", F.coalesce("root", "a").alias("a_root"))
    grouped = write_table(grouped, fresh_path(index.sparkSession, "grouped_index"))
    several = grouped.groupBy("entry").agg((F.min("a_root") < F.max("a_root")).alias("several")).where("several").select("entry")
    mixed = grouped.join(several.hint("merge"), "entry", "left_semi")
    others = mixed.withColumnsRenamed({"a": "b", "a_root": "b_root"})
    pairs = mixed.join(others.hint("merge"), "entry").where((F.col("a_root") < F.col("b_root")) & _near())
    return pairs.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """(simhash, component) for a table of different fingerprints: the smallest one linked, directly or through others.

    Large groups are first joined through one fingerprint for each index entry.
    That leaves few links to look for: those between different groups.
    """
    index = write_table(shared_entries(fingerprints), fresh_path(fingerprints.sparkSession, "index"))
    near = connected_components(_links_to_centres(index))
    roots = connected_components(_links_between_groups(index, near)).toDF("root", "component")
    grouped = fingerprints.join(near.withColumnRenamed("node", "simhash").hint("merge"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    return grouped.join(roots.hint("merge"), "root", "left").select("simhash", F.coalesce("component", "root").alias("component"))


def _with_component(rows: DataFrame) -> DataFrame:
    """``rows`` with ``component``: the smallest fingerprint linked to theirs, directly or through others."""
    distinct = write_table(rows.select("simhash").distinct(), fresh_path(rows.sparkSession, "fingerprints"))
    return rows.join(fingerprint_groups(distinct).hint("merge"), "simhash")


def near_duplicate_groups(docs: DataFrame, length: int = 4) -> DataFrame:
    """(doc_id, simhash, component_id) of every row; ``component_id`` is the smallest ``doc_id`` linked to it.

    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    A group whose ids are all null has a null id. Repeated rows are all returned.
    """
    slim = with_fingerprint(docs.select("doc_id", "text"), length).drop("text")
    rows = write_table(slim, fresh_path(docs.sparkSession, "simhash"))
    each = _with_component(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    each = write_table(each, fresh_path(docs.sparkSession, "groups"))
    ids = each.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = each.join(ids.hint("merge"), "component").select("simhash", "component_id")
    return rows.join(named.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, length: int = 4) -> DataFrame:
    """One row of every group of near-duplicates, the one with the smallest ``doc_id`` (null last).

    Rows keep their own columns. The texts are written once, with a row number
    that tells repeated rows apart.
    """
    spark = docs.sparkSession
    whole = with_fingerprint(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), length).drop("text")
    numbered = write_table(whole.withColumn("row", F.monotonically_increasing_id()), fresh_path(spark, "simhash"))
    slim = numbered.select("simhash", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("rank"))
    each = _with_component(slim.groupBy("simhash").agg(F.min("rank").alias("rank")))
    kept = each.groupBy("component").agg(F.min("rank").alias("rank")).select(F.col("rank.row").alias("row"))
    dropped = write_table(slim.select("rank.row").join(kept.hint("merge"), "row", "left_anti"), fresh_path(spark, "copies"))
    return numbered.join(dropped.hint("merge"), "row", "left_anti").select("doc.*")
