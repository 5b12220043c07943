"""Passages, languages, licences and shards against plain versions over small made-up
texts, with rows that share an id or have none."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ecgframe.llm import decontamination, language_filters, licenses, sharding, suffix_tree


def words(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def overlaps(doc: str | None, item: str | None) -> bool:
    """Whether any 13 aligned words differ in two at most; shorter items must occur whole,
    those under 8 words as a line."""
    a, b = words(doc), words(item)
    if not b:
        return False
    if len(b) < 8:
        return any(words(line) == b for line in (doc or "").split("\n"))
    size = min(13, len(b))
    allowed = 2 if size == 13 else 0
    return any(sum(x != y for x, y in zip(a[i:i + size], b[j:j + size], strict=True)) <= allowed
               for i in range(len(a) - size + 1) for j in range(len(b) - size + 1))


def test_passages_match_a_plain_search(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (1, 3, 7, 8, 10, 12, 13, 14, 20, 40, 60) for _ in range(3)]
    docs = [None, "", "\n\n"]
    for _ in range(250):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        part = rng.choice(items).split()
        at = rng.randrange(len(part))
        part = part[at:at + rng.randint(1, 40)] if rng.random() < 0.4 else part
        part = [w if rng.random() > rng.choice((0, 0, 0.1, 0.2)) else "other" for w in part]
        mark = rng.choice((" ", "\n", ".\n"))
        docs.append(" ".join(text[:20]) + mark + " ".join(part).upper() + mark + " ".join(text[20:]))
    found = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
        spark.createDataFrame([*enumerate(items), (900, None), (901, "?!")], "item_id bigint, text string")).collect()
    expected = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items) if overlaps(doc, item)}
    assert len(expected) > 100
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert 0 < r["n_equal"] <= r["n_words"] <= len(words(items[r["item_id"]]))


def test_language_shares_match_plain_sets(spark):
    rng = random.Random(3)
    # One made-up language with few letters and one with thousands, so with very many n-grams.
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60)) for _ in range(60)]
    signs = [chr(0x4E00 + i) for i in range(4000)]
    pairs = ["".join(rng.choices(signs, k=2)) for _ in range(30_000)]
    wide = [" ".join(pairs[i::20]) for i in range(20)] * 2
    docs = spark.createDataFrame([(i, t, "aa" if i < 60 else "zz") for i, t in enumerate(plain + wide)],
                                 "doc_id bigint, text string, lang string")
    model = language_filters.fit_language_filter(docs)
    counts = {"aa": Counter(), "zz": Counter()}

    def grams(text: str) -> list[bytes]:
        data = b" " + text.encode() + b" "
        return [data[i:i + 4] for i in range(len(data) - 3) if data[i + 1] != 32]

    for i, text in enumerate(plain + wide):
        counts["aa" if i < 60 else "zz"].update(grams(text))
    assert len(counts["zz"]) > 70_000 and len(model.masks) > language_filters.FILTER_SLOTS
    for r in language_filters.predict_languages(docs, model).collect():
        own = "aa" if r["doc_id"] < 60 else "zz"
        held = [counts[own][g] > 1 for g in grams((plain + wide)[r["doc_id"]])]
        assert r["lang_pred"] == own and r["score"] == pytest.approx(sum(held) / len(held), abs=0.01)


def test_held_out_documents_teach_nothing(spark, small_dir, fresh_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs.write.parquet(f"{fresh_dir}/a/documents.parquet")
    # The same texts, but those held out from learning languages name a made-up one.
    held = {r["doc_id"] for r in docs.select("doc_id").collect() if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2}
    docs.withColumn("lang", F.when(F.col("doc_id").isin(held), "qq").otherwise(F.col("lang"))) \
        .write.parquet(f"{fresh_dir}/b/documents.parquet")
    first, second = (sorted(map(tuple, language_filters.document_languages(spark, f"{fresh_dir}/{d}").collect()))
                     for d in "ab")
    assert first == second and {r[0] for r in first if r[1]} == held

    for r in suffix_tree.document_scores(spark, small_dir).select("doc_id", "held_out").collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)


def test_licences_of_rows_without_an_id_of_their_own(spark):
    rows = [(None, "Released under the MIT License."), (None, "Nothing."), (5, "Licensed under CC BY 4.0."), (5, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.known_notices(spark))
    assert Counter((r["doc_id"], r["text_license"]) for r in found.collect()) == Counter(
        [(None, "MIT"), (None, None), (5, "CC-BY-4.0"), (5, None)])


def test_overfull_ranges_and_equal_rows_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    monkeypatch.setattr(sharding, "MAX_RANGES", 4)
    docs = spark.createDataFrame([(i if i % 2 else 7, "same" if i % 2 == 0 else "x" * (i % 50)) for i in range(4000)],
                                 "doc_id bigint, text string")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.lit(12).alias("size"),
                       F.crc32("text").alias("text_crc32"))
    assert max(r["count"] for r in sharding.cut(rows, 4000, 48_000, 6).groupBy("range", "part").count().collect()) < 120
    found = sharding.shard_documents(docs, 6).collect()
    size, slots = Counter(), {}
    for r in found:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == 4000
    assert max(size.values()) - min(size.values()) < 2 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_record(spark, fresh_dir):
    rows = [(i if i % 5 else None, "t" * (i % 90) if i % 7 else None, i, i) for i in range(900)] + [(1, "t", 1, 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int, slot int")
    sharding.write_shards(docs, f"{fresh_dir}/shards", 5, file_rows=100)
    found = spark.read.parquet(f"{fresh_dir}/shards")
    assert Counter((r["doc_id"], r["text"], r["size"]) for r in found.collect()) == Counter(r[:3] for r in rows)
    per_shard = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
                                           F.max("slot").alias("last")).collect()
    assert len(per_shard) == 5 and all(r["n"] == r["slots"] == r["last"] + 1 for r in per_shard)
