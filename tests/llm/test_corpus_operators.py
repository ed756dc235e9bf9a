"""Duplicates, decontamination, mixing, sharding and URL rules against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_duplicates, jobs, near_duplicates
from tarmac.llm.decontamination import ItemFinder, contaminated, fewest_edits, without_benchmark
from tarmac.llm.mixing import _whole_copies, mix_report, mixed
from tarmac.llm.sharding import assign_shards
from tarmac.llm.url_filter import judge_urls

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of random words with a large group of copies, null and blank texts, repeated rows and a null source."""
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 60))), draw.choice(["a", "b", "c", None]), 1) for i in range(300)]
    rows += [(1000 + i, "the same text for all of these", "a", 1) for i in range(150)]
    rows += [(2000, None, "b", 1), (2001, "", "b", 1), (2002, " \t\n", None, 1), (5, *rows[5][1:]), (2003, rows[5][1].replace(" ", "\n\n"), "c", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)])
def test_exact_duplicates(spark, docs, tmp_path, digest):
    """Also with a digest of one letter, which most texts share."""
    path = str(tmp_path / "docs")
    half = F.col("doc_id") % 2 == 0
    for part in (docs.where(half), docs.where(~half)):  # the second call goes on from the first
        part.write.mode("append").parquet(path)
        arrivals = spark.readStream.schema(docs.schema).parquet(path)
        exact_duplicates.follow_texts(arrivals, str(tmp_path / "checkpoint"), str(tmp_path / "index"), digest)
    found = exact_duplicates.find_duplicates(spark.read.parquet(path), spark.read.parquet(str(tmp_path / "index")), digest)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    expected = Counter((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    rows = found.collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == expected
    kept = [r["doc_id"] for r in rows if r["kept"]]
    assert sorted(kept) == sorted(min(ids) for ids in groups.values())


def test_fingerprint_groups(spark):
    """A dense group, a chain of links and lone fingerprints give the components of all pairs."""
    draw = random.Random(5)
    values = {draw.getrandbits(63) for _ in range(200)}
    centre = draw.getrandbits(63)
    values |= {centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(150)}
    link = draw.getrandbits(63)
    for step in range(12):
        link ^= 0b1111 << (5 * step)
        values.add(link)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = spark.createDataFrame([(v,) for v in values], "simhash long")
    assert {r["simhash"]: r["component"] for r in near_duplicates.fingerprint_groups(rows).collect()} == {v: find(v) for v in values}


def test_fingerprint_index_is_never_broadcast(spark, capsys):
    """Spark takes the index for as small as the fingerprints it comes from, so a join must not leave it the choice."""
    rows = spark.range(100).select(F.xxhash64("id").alias("simhash"))
    near_duplicates.shared_entries(rows).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_groups_are_joined_without_broadcasts(docs, capsys):
    """The tables of fingerprints and groups grow with the documents, so Spark's driver must not gather them."""
    near_duplicates.near_duplicate_groups(docs).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_one_of_each_group_stays(docs):
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1000 in ids and not any(1000 < i < 1150 for i in ids) and ids.count(5) == 1 and 2003 not in ids
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def _plain_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    draw = random.Random(1)
    for _ in range(200):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, 90))) for _ in range(2))
        assert fewest_edits(item, text)[0] == _plain_edits(item, text)


def test_benchmark_items_are_found(spark):
    draw = random.Random(2)
    item = " ".join(draw.choices(WORDS, k=20))
    edited = item.replace(item[30:34], "zz", 1).upper()
    cover = " ".join(draw.choices(WORDS, k=300))
    rows = [(1, f"{cover} {item} {cover}"), (2, f"{cover}\n{edited}"), (3, cover), (4, None), (5, ""), (6, item[:len(item) // 2]), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "oak"), (10, " ".join(draw.choices(WORDS, k=20)))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in contaminated(docs, items).collect()}
    oaks = {i for i, text in rows if "oak" in (text or "").lower().split()}
    assert set(found) == {(1, 7), (2, 7), (None, 7)} | {(i, 9) for i in oaks} and found[1, 7] == 0 < found[2, 7]
    assert {r["doc_id"] for r in without_benchmark(docs, items.where("item_id <> 9")).collect()} == {3, 4, 5, 6}
    assert {r["doc_id"] for r in without_benchmark(docs, items).collect()} == {3, 4, 5, 6} - oaks
    assert without_benchmark(docs, items.limit(0)).count() == len(rows)


def test_no_window_of_repetitive_texts_is_skipped():
    """Every item within its budget of edits is found, as a plain search over the whole text finds it."""
    draw, found = random.Random(11), 0
    for _ in range(150):
        items = [(i, "".join(draw.choices("ab", k=draw.randint(40, 60)))) for i in range(8)]
        text = ""
        for _, item in draw.choices(items, k=4):
            letters = list(item)
            for _ in range(draw.randint(0, 8)):
                letters[draw.randrange(len(letters))] = draw.choice(["a", "b", "", "ab"])
            text += "".join(letters) + "".join(draw.choices("ab", k=draw.randint(0, 20)))
        finder = ItemFinder(items)
        expected = {i: edits for i, item in items if (edits := _plain_edits(item, text)) <= finder.budget(item)}
        assert {i: edits for i, edits, _ in finder.find(text)} == expected
        found += len(expected)
    assert found > 300


def test_many_sizes_in_one_source(spark):
    """200,000 different sizes of one source are rounded in seconds, and the words come out even."""
    classes = spark.range(1, 200_001).select(F.lit("=a").alias("key"), F.col("id").alias("size"), F.lit(1).cast("long").alias("n"),
                                             (F.lit(0.5) + F.col("id") % 7 / 10).alias("rate"))
    start = time.monotonic()
    got = _whole_copies(classes).join(classes, ["key", "size"]).agg(
        F.count("*").alias("sizes"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.sum(F.col("rate") * F.col("size")).alias("due"),
        F.max("copies").alias("most")).first()
    assert got["sizes"] == 200_000 and abs(got["taken"] - got["due"]) <= 1 and got["most"] <= 3
    assert time.monotonic() - start < 60


def test_columns_of_the_caller_stay(spark):
    rows = [(i, f"text number {i % 5} of several words in a row", "x", i, "y") for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "simhash", "row", "a.b"])
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows)
    urls = spark.createDataFrame([(1, "https://a.example.com/en/", "mine")], "page_id long, url string, Verdict string")
    assert judge_urls(urls).select("verdict").first()[0] == "block"


def test_equal_texts_reads_the_given_table_only(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet_old")
    kept = jobs.equal_texts(spark, str(tmp_path)).where("kept").count()
    assert kept == len({re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in docs.collect()})


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = ["He asked: What is  2+2? Nobody knew.", "what is 2+3?", "the capital of France", "the capital of Frances", "他问中国的首都是哪里吗"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "what is 2+2?"), (2, "Capital of France"), (3, "中国的首都是哪里"), (4, " ")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in contaminated(docs, items).collect()} == {(0, 1, 0), (2, 2, 0), (4, 3, 0)}
    assert {r["doc_id"] for r in without_benchmark(docs, items).collect()} == {1, 3}


def test_mix_reaches_its_targets(docs):
    rows = mix_report(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    targets, taken = {}, Counter()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        targets[source[r["doc_id"]]] = r["target"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) and r["source_size"] == sizes[source[r["doc_id"]]]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 61 for s, t in targets.items())
    copies = Counter(r["doc_id"] for r in mixed(docs).collect())
    assert sum(copies[r["doc_id"]] > 0 for r in rows) == sum(r["taken"] > 0 for r in rows)
    assert mix_report(docs.limit(0)).count() == 0 == mixed(docs.limit(0)).count()


def test_shards_are_even_and_keep_copies_together(docs):
    rows = assign_shards(docs, F.col("text"), 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    held = sorted(Counter(r["shard"] for r in rows if 1000 <= r["doc_id"] < 1150).values())
    assert len(held) <= 4  # 150 copies, 65 rows a shard
    assert assign_shards(docs.limit(0), F.col("text")).count() == 0


@pytest.mark.parametrize("copies", [lambda i: 2, lambda i: 900 if i == 0 else 300 if i < 4 else 2 + i % 7])
def test_copies_meet_when_every_text_has_some(spark, copies):
    """All shards are full from the start, so rows can only trade places."""
    rows = spark.createDataFrame([(i, c) for i in range(600) for c in range(copies(i))], "text long, copy long")
    held, sizes = defaultdict(set), Counter()
    for r in assign_shards(rows, F.col("text")).collect():
        held[r["text"]].add(r["shard"])
        sizes[r["shard"]] += 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(s) > 1 for s in held.values()) < 60


def test_url_rules(spark):
    cases = {"https://Example.com/en/a?x=/": ("example.com", "/en/a", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
             "ftp://a.net/fr/b#c": ("a.net", "/fr/b", "net/fr/", "block"), "http://a.net?x=/fr/": ("a.net", "", None, None),
             "no scheme": ("", "", None, None), None: ("", "", None, None), "http://x.org/" + "a" * 50_000: ("x.org", "/" + "a" * 50_000, None, None)}
    urls = spark.createDataFrame([(u, "mine") for u in cases], "url string, features string")
    rows = judge_urls(urls, trees=2).collect()
    assert len(rows) == len(cases)
    for r in rows:
        host, path, rule, verdict = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"], r["features"]) == (host, path, rule, "mine")
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert judge_urls(urls.limit(0)).count() == 0
