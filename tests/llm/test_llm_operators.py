"""The language-model operators against brute-force versions, exact round trips and
small made-up texts, with nulls, repeated rows and empty tables among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ecgframe.llm import boosted_rules, decontamination, document_stats, jaccard_join, kernel_quality
from ecgframe.llm import language_filters, licenses, pieces, sharding, suffix_tree, token_files
from ecgframe.llm.components import connected_components
from ecgframe.llm.storage import stored
from ecgframe.llm.words import find_words, windows

SPACES = "[\x20\x09-\x0D]+"
# Made-up texts with odd white space, marks, other scripts and empty values.
ODD = [None, "", " \n\t ", "a", "One two", "x\x0bé y\x85z  Ünï\r\nx", "一二三 四", "!! !! !! !! !! !! !!",
       "w " * 3000, "line one here\nline one here\nLine one here\n\n", "z" * 5000]
SCHEMA = "doc_id bigint, text string, lang string, source string, node string"


def split(text: str | None) -> list[str]:
    return [w for w in re.split(SPACES, text or "") if w]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def prose() -> list[str]:
    rng = random.Random(5)
    common = ["the", "of", "and", "to", "in"]
    words = ["".join(rng.choice(["tha", "er", "on", "ing", "sto", "ble"]) for _ in range(rng.randint(1, 4)))
             for _ in range(900)]
    return [" ".join(rng.choice(common if rng.random() < 0.3 else words) for _ in range(rng.randint(12, 160))) + "."
            for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark, prose):
    """Prose with copies, near copies, odd texts, a row without an id and a repeated row."""
    rng = random.Random(6)
    texts = list(prose)
    for base in prose[:12]:
        texts.append(base)
        for edits in (1, 2, 4):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, "en", "s", "clash") for i, t in enumerate(texts + ODD)]
    return spark.createDataFrame([*rows, (None, prose[0], None, None, None), rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (5, None)], "doc_id bigint, quality int")


def test_words_and_windows():
    words = find_words(pa.array(ODD), lower=True)
    expected = [split(lower(t)) for t in ODD]
    assert words.count.tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(words.hash.tolist())) == len(set(flat))
    _, row, _ = windows(words, 5, short=True)
    assert np.bincount(row, minlength=len(ODD)).tolist() == [max(len(e) - 4, 1) if e else 0 for e in expected]


def test_document_stats_match_a_plain_count(prose):
    texts = [*ODD, *prose[:20], prose[0] + "\n" + prose[0], "a b c d e f a b c d e | # $"]
    found = document_stats.text_stats(pa.array(texts))
    for i, text in enumerate(texts):
        words = split(text)
        grams = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        twice = {j + k for j, g in enumerate(grams) if Counter(grams)[g] > 1 for k in range(5)} if len(grams) < 500 \
            else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if split(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(twice))
        assert tuple(int(found[c][i]) for c in document_stats.COUNTS) == expected, text


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for e in edges for n in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = connected_components(spark.createDataFrame([*edges, (7, None)], "a bigint, b bigint"))
    assert {r["node"]: r["root"] for r in found.collect()} == {n: find(n) for a, b in edges if a != b for n in (a, b)}


def test_join_matches_brute_force(docs):
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    shingles = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := split(lower(r["text"]))) else set()
                for r in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    smallest = {}
    for i, r in enumerate(root):
        smallest[r] = min(smallest.get(r, rows[i]["doc_id"]), rows[i]["doc_id"])
    expected = sorted((r["doc_id"], len(s), smallest[c], n) for r, s, c, n in zip(rows, shingles, root, links, strict=True))
    found = [tuple(r) for r in jaccard_join.similar_documents(docs).collect()]
    assert sorted(r for r in found if r[0] is not None) == expected
    assert [r[2:] for r in found if r[0] is None] == [(None, 0)]


def test_large_families_are_compared_in_cells(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.similar_documents(docs.filter("doc_id is not null")).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    assert sorted(map(tuple, jaccard_join.similar_documents(docs.filter("doc_id is not null")).collect())) == whole


def test_seeds_hit_every_allowed_overlap():
    size = decontamination.OVERLAP_WORDS
    for wrong in combinations(range(size), decontamination.SUBSTITUTIONS):
        assert any(not {start + place for place in mask} & set(wrong)
                   for mask in decontamination.MASKS for start in range(size - mask[-1]))


def test_contaminated_finds_replaced_words(spark, prose):
    item = prose[1].split()[:30]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    broken = [w if i % 3 else "other" for i, w in enumerate(item)]
    rows = [(1, "Before it. " + " ".join(item).upper() + "! After"), (2, " ".join(["x", "y", *changed, "z"])),
            (3, " ".join(broken)), (4, None), (5, prose[2]), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None)],
                                  "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert (found[1, 7]["doc_word"], found[1, 7]["n_words"], found[1, 7]["n_equal"]) == (2, 30, 30)
    assert found[2, 7]["n_words"] > found[2, 7]["n_equal"] >= 25


def test_boosted_trees_keep_their_constraints():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] - x[:, 1] + 0.3 * np.sin(3 * x[:, 2]) + rng.normal(size=3000) * 0.3 > 0).astype(float)
    trees = boosted_rules.fit_trees(x, y, np.array([1, -1, 0]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.9
    for feature, way in ((0, 1), (1, -1)):
        line = np.repeat(x[:40], 60, 0)
        line[:, feature] = np.tile(np.linspace(-3, 3, 60), 40)
        assert (way * np.diff(trees.score(line).reshape(40, 60), axis=1) >= -1e-12).all()


def test_quality_models_learn_and_rate_every_row(spark, prose):
    junk = [re.sub(r"(\w+)", r"\1###", t) for t in prose]
    texts = [*prose, *junk, *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r for r in kernel_quality.quality_scores(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= r["score"] <= 1 for r in scores.values())
    held = [i for i in range(240) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert [i for i in range(240) if scores[i]["held_out"]] == held
    assert sum(scores[i]["predicted"] == int(i < 120) for i in held) > 0.95 * len(held)
    rules = {r["doc_id"]: r for r in boosted_rules.quality_rules(docs, labels).collect()}
    assert all(rules[i]["kept"] == (i < 120) for i in range(240))
    assert all(r["base_failed"] for i, r in rules.items() if len(split(texts[i])) < 10)


def test_isotonic_pools_to_a_rising_curve():
    at, level = kernel_quality.isotonic(np.arange(6.0), np.ones(6), np.array([0, 0.4, 0.2, 0.3, 1, 0.9]))
    assert (np.diff(at) > 0).all() and (np.diff(level) > 0).all()
    assert np.allclose(level, [0, 0.3, 0.95])


@pytest.mark.parametrize("hot", [False, True])
def test_shards_are_even_and_gapless(spark, prose, hot):
    rows = [(7 if hot and i % 3 else i, prose[i % 120]) for i in range(3000)] + [(None, None), (2, ""), (2, "")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted(
        (i or -1, len((t or "").encode()) + 8) for i, t in rows)
    sizes = Counter()
    slots: dict[int, list[int]] = {}
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r["size"] for r in found)
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_suffix_tree_scores(docs):
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    training = rows.filter("doc_id % 10 <> 0")
    tokens = {r["doc_id"]: [*split(lower(r["text"])), "\n"] for r in rows.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 10 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    found = suffix_tree.score_texts(rows, training).collect()
    assert len(found) == len(tokens)
    for r in found:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    held = [r for r in found if r["doc_id"] % 10 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_unseen_words_are_scored_by_their_spelling(spark, prose):
    # Made-up words: the first is built like the training words, the others aren't.
    texts = ["erstoblething", "qzxkvjqwzxkvj", "qzxkv jqwzx " * 20, "z" * 5000, prose[0]]
    assert not {w for t in texts[:4] for w in t.split()} & {w for t in prose for w in t.split()}
    training = spark.createDataFrame([(t,) for t in prose], "text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["score"] / r["n_tokens"] for r in suffix_tree.score_texts(docs, training).collect()}
    assert found[0] > found[1] + 1
    assert found[4] > found[2] + 1
    assert -math.inf < found[3] < found[1]


def test_suffix_tree_distributions_sum_to_one(docs):
    grams = docs.select("text").mapInArrow(suffix_tree._count, "word boolean, key bigint, n bigint").filter("not word")
    tree = suffix_tree.fit_suffix_tree(stored(grams.select("key", "n"), "grams"))
    assert len(tree.length) > 5
    assert np.allclose((10.0 ** tree.log_next).sum(1), 1, atol=1e-4)


def test_suffix_tree_keeps_every_context_that_tells_something(spark):
    # Made-up counts: after each of 70,000 contexts another symbol follows than after most others.
    grams = spark.range(70_000).select(F.expr(
        "(97 + id % 41) << 32 | (97 + id div 41 % 41) << 24 | (97 + id div 1681 % 41) << 16 | (97 + id div 68921) << 8 "
        "| (97 + (id * 7 + id div 41 * 3 + id div 1681) % 41)").alias("key"), F.lit(50).cast("bigint").alias("n"))
    tree = suffix_tree.fit_suffix_tree(grams)
    assert (tree.length == 4).sum() == 70_000
    kept = np.flatnonzero(tree.length == 4)
    assert (tree.states()[tree.context[kept]] == kept).all()
    assert np.allclose((10.0 ** tree.log_next).sum(1), 1, atol=1e-4)


def test_pieces_equal_the_library_and_decode(docs, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=path)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect():
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")


def test_languages_and_texts_without_letters(spark, prose):
    other = [re.sub("[aeio]", lambda m: {"a": "ü", "e": "au", "i": "ei", "o": "ö"}[m[0]], t) for t in prose]
    rows = [(i, t, "en" if i < 120 else "xx") for i, t in enumerate(prose + other)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "xx"), (902, "一二", None)],
                                 "doc_id bigint, text string, lang string")
    model = language_filters.fit_language_filter(docs.filter("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language_filters.predict_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert found[902]["lang_pred"] in ("en", "xx") and found[902]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_licenses_by_canonical_digest(spark):
    mit = licenses.NOTICES["MIT"][-1]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", "  \n")), (2, "Text.\nreleased under the MIT licence\nMore."),
            (3, None), (4, "The MIT License is short."), (5, ""), (6, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs, licenses.known_notices(spark)).collect()}
    assert len(found) == 6
    assert found[1]["text_license"] == "MIT" and found[2]["line_licenses"] == ["MIT"]
    assert found[6]["text_license"] == "CC-BY-NC-4.0"
    assert all(found[i]["text_license"] is None and found[i]["line_licenses"] == [] for i in (3, 4, 5))


def test_full_licenses_with_headings_and_after_other_text(spark):
    texts = {name: text for name, text in reversed(licenses.full_texts())}
    mit = "MIT License\n\nCopyright (c) 2020 A. Person\n" + licenses.NOTICES["MIT"][-1]
    wrapped = " ".join(texts["BSD-3-Clause"].split()).replace("the copyright holder nor", "Some Company nor") \
        .replace("COPYRIGHT HOLDER", "COPYRIGHT\nHOLDER")
    rows = [(0, mit), (1, "Some words before.\n" + mit + "\nAnd after."), (2, wrapped),
            (3, "About this work\n" + texts["GPL-3.0"] + "\n" + texts["Apache-2.0"]), (4, texts["MPL-2.0"][:-900])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs, licenses.known_notices(spark)).collect()}
    assert [found[i]["text_license"] for i in range(5)] == ["MIT", None, "BSD-3-Clause", None, None]
    assert [found[i]["line_licenses"] for i in range(5)] == [
        ["MIT"], ["MIT"], ["BSD-3-Clause"], ["Apache-2.0", "GPL-3.0"], []]


def test_token_files_round_trip(docs, fresh_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    ids = [[*library.encode(t, add_special_tokens=False).ids, 2] for _, t in rows]
    manifest = token_files.write_token_files(docs, fresh_dir, path, sequence_tokens=64)
    found = sorted((tuple(r) for r in token_files.read_token_files(manifest).collect()), key=lambda r: r[1])
    start = np.cumsum([0, *map(len, ids)]).tolist()
    assert found == [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes()))
                     for (d, _), s, i in zip(rows, start, ids, strict=False)]
    first = manifest.orderBy("part").first()
    file, flat = token_files.TokenFile(first["file"]), [i for t in ids for i in t][:first["n_tokens"]]
    for at in (0, 5, (len(flat) - 1) // 64):
        sequence, mask = file.sequence(at)
        assert len(sequence) == 64 and sequence[mask].tolist() == flat[at * 64:at * 64 + 64]


def test_empty_tables(spark, docs, labels, fresh_dir):
    none = docs.limit(0)
    path = os.environ["TOKENIZER_DIR"]
    bench = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        jaccard_join.similar_documents(none), decontamination.contaminated(none, bench),
        kernel_quality.quality_scores(none, labels.limit(0)), boosted_rules.quality_rules(none, labels.limit(0)),
        sharding.shard_documents(none), suffix_tree.score_texts(none, none),
        pieces.encode_pieces(none, os.path.join(path, "piece_bpe_32k.model")),
        language_filters.predict_languages(none, language_filters.fit_language_filter(none)),
        licenses.scan_licenses(none, licenses.known_notices(spark)),
        token_files.read_token_files(token_files.write_token_files(none, fresh_dir, os.path.join(path, "word_bpe_49k.json")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_models_without_training_rows(docs, labels):
    n = docs.count()
    assert {r["score"] for r in boosted_rules.quality_rules(docs, labels.limit(0)).select("score").collect()} == {0.5}
    assert kernel_quality.quality_scores(docs, labels.limit(0)).count() == n
    assert suffix_tree.score_texts(docs, docs.limit(0)).filter("n_known = 0").count() == n


def test_texts_of_unnamed_languages_are_dropped(spark, data_root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 100 and lang is not null")
    true = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    # No text names English, and a fifth of the others name no language.
    unnamed = docs.withColumn("lang", F.expr("if(lang = 'en' or doc_id % 5 = 0, null, lang)"))
    kept = {r["doc_id"] for r in corpus_pipeline.drop_unknown_languages(spark, unnamed, "").select("doc_id").collect()}
    english = {i for i, lang in true.items() if lang == "en"}
    others = set(true) - english
    assert len(english & kept) < 0.05 * len(english)
    assert {i for i in others if i % 5} <= kept and len(others & kept) > 0.97 * len(others)


def test_pipeline_stages_keep_columns(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, folder), "stage")
        assert 0 < out.count() <= docs.count(), name
        assert out.columns[:5] == docs.columns[:5]
        docs = out
    assert docs.columns[-1] == "ids" and docs.count() == docs.select("doc_id").distinct().count()
