"""Find benchmark passages in training documents, also where words were replaced.

A spaced seed hashes the words at fixed places of a short span and ignores the
others. Documents and benchmark items are joined on these hashes; around each
hit the aligned words are then compared one by one. Any 13 aligned words of which
at most two differ share a hit of one of the two masks below. An item too short for
a seed is looked up by the hash of all its words among the lines of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.storage import FILTER_BITS, bit_filter, documents, may_hold, stored
from ecgframe.llm.words import Words, find_words, mix, per_slice, text_bytes

#: Word places that each seed looks at.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
OVERLAP_WORDS = 13
SUBSTITUTIONS = 2
SEED_WORDS = 8


def short_lines(words: Words, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines that are too short for a seed, and the word each starts at.
    ``breaks`` are the places of the line breaks among the bytes of the texts."""
    line = np.searchsorted(breaks, words.start) + words.row
    at = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(at, len(line)))
    at, size = at[size < SEED_WORDS], size[size < SEED_WORDS]
    value = size.astype(np.uint64)
    for k in range(SEED_WORDS - 1):
        more = size > k
        value[more] = mix(value[more] * np.uint64(3) + words.hash[at[more] + k])
    return value, at


def seeds(words: Words, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every seed that lies within one text and of every short line, and the
    word each starts at."""
    word, row = words.hash, words.row
    short = short_lines(words, breaks)
    value, at = [short[0]], [short[1]]
    for number, mask in enumerate(MASKS):
        start = np.arange(max(len(word) - mask[-1], 0))
        start = start[row[start] == row[start + mask[-1]]]
        total = np.full(len(start), number + 1, np.uint64)
        for place in mask:
            total = total * np.uint64(0x9E3779B97F4A7C15) + word[start + place]
        value.append(mix(total))
        at.append(start)
    return np.concatenate(value), np.concatenate(at)


def _lists(values: np.ndarray, cut: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(cut.astype(np.int32), values.view(np.int64) if values.dtype == np.uint64 else values)


def _item_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = find_words(batch["text"], lower=True, punctuation=False)
    value, at = seeds(words, np.empty(0, np.int64))
    order = np.argsort(at, kind="stable")
    value, at = value[order], at[order]
    cut = np.searchsorted(words.row[at], np.arange(batch.num_rows + 1))
    return pa.record_batch({"item_id": batch["item_id"], "item_words": _lists(words.hash, words.first),
                            "seed": _lists(value, cut), "item_at": _lists(at - words.first[words.row[at]], cut)})


def _regions(low: np.ndarray, high: np.ndarray):
    """Stretches of documents around possible seed hits: their words, and the hits in them."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch["text"], lower=True, punctuation=False)
        value, at = seeds(words, np.flatnonzero(text_bytes(batch["text"])[0] == 10))
        held = may_hold(low, value)
        value, at = value[held], at[held]
        held = may_hold(high, value >> np.uint64(FILTER_BITS))
        value, at = value[held], at[held]
        order = np.argsort(at, kind="stable")
        value, at = value[order], at[order]
        row = words.row[at]
        new = np.ones(len(at), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] - at[:-1] > 2 * OVERLAP_WORDS)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)]
        start = np.maximum(at[first] - OVERLAP_WORDS, words.first[row[first]])
        end = np.minimum(at[last - 1] + 2 * OVERLAP_WORDS, words.first[row[first] + 1])
        inside = np.concatenate([np.arange(a, b) for a, b in zip(start, end, strict=True)] or [np.empty(0, np.int64)])
        cut = np.concatenate([[0], np.cumsum(end - start)])
        hits = np.append(first, len(at))
        return pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array(row[first])), "doc_at": start - words.first[row[first]],
            "doc_words": _lists(words.hash[inside], cut), "seed": _lists(value, hits),
            "at": _lists(at - np.repeat(start, last - first), hits)})
    return per_slice(run)


def overlaps(doc: np.ndarray, doc_at: np.ndarray, item: np.ndarray, item_at: np.ndarray,
             shift: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare aligned word lists, all pairs at once.

    Pair i has the words ``doc[doc_at[i]:doc_at[i + 1]]`` and those of ``item`` likewise;
    ``shift`` is the document's place less the item's. Returns, for the pairs that
    overlap, the pair, the first word of the widest overlap in the document, its length and its
    equal words. An overlap is covered by windows of 13 words with at most two
    substitutions each; an item of fewer words must lie in the document whole."""
    start = np.maximum(shift, 0)
    size = np.maximum(np.minimum(np.diff(doc_at), np.diff(item_at) + shift) - start, 0)
    first = np.concatenate([[0], np.cumsum(size)])
    pair = np.repeat(np.arange(len(shift)), size)
    place = np.arange(first[-1]) - first[pair] + start[pair]
    equal = doc[doc_at[pair] + place] == item[item_at[pair] + place - shift[pair]]
    total = np.concatenate([[0], np.cumsum(equal)])
    width = np.minimum(np.diff(item_at), OVERLAP_WORDS)[pair]
    at = np.flatnonzero(np.arange(first[-1]) + width <= first[pair + 1])
    wide = width[at]
    wrong = wide - (total[at + wide] - total[at])
    good = at[wrong <= np.where(wide == OVERLAP_WORDS, SUBSTITUTIONS, 0)]
    new = np.ones(len(good), bool)
    new[1:] = (pair[good[1:]] != pair[good[:-1]]) | (np.diff(good) > width[good[:-1]])
    run = np.flatnonzero(new)
    count = np.diff(np.append(run, len(good)))
    order = np.lexsort((run, -count, pair[good[run]]))
    found, widest = np.unique(pair[good[run[order]]], return_index=True)
    widest = order[widest]
    low, last = good[run[widest]], good[run[widest] + count[widest] - 1]
    # The overlap starts and ends with an equal word.
    held = np.flatnonzero(equal)
    low, high = held[np.searchsorted(held, low)], held[np.searchsorted(held, last + width[last]) - 1] + 1
    return found, place[low], high - low, total[high] - total[low]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, item = batch["doc_words"], batch["item_words"]
        if not batch.num_rows:
            continue
        pair, at, size, equal = overlaps(
            doc.values.to_numpy(), doc.offsets.to_numpy().astype(np.int64), item.values.to_numpy(),
            item.offsets.to_numpy().astype(np.int64), batch["shift"].to_numpy())
        rows = batch.take(pa.array(pair))
        yield pa.record_batch({"doc_id": rows["doc_id"], "item_id": rows["item_id"],
                               "doc_word": rows["doc_at"].to_numpy() + at, "n_words": size, "n_equal": equal})


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Case and
    punctuation don't count. Returns one row for each document and item that overlap
    in 13 words or more with at most two replaced in any 13: doc_id, item_id,
    doc_word (where the longest overlap starts), n_words and n_equal. Items of 8 to 12
    words must occur whole, and shorter ones as a line of their own. Items without a
    word and null texts match nothing, and rows without an id are left out. Repeated rows give one result.
    """
    items = stored(benchmark.filter("item_id is not null").select(F.col("item_id").cast("bigint"), "text")
                   .dropDuplicates().mapInArrow(
        per_slice(_item_seeds), "item_id bigint, item_words array<bigint>, seed array<bigint>, item_at array<bigint>"),
        "items")
    known = items.select("item_id", F.explode(F.arrays_zip("seed", "item_at")).alias("s")).select(
        "item_id", F.col("s.seed").alias("seed"), F.col("s.item_at").alias("item_at"))
    beyond = known.select(F.shiftrightunsigned("seed", FILTER_BITS).alias("seed"))
    regions = stored(docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _regions(bit_filter(known, "seed"), bit_filter(beyond, "seed")),
        "doc_id bigint, doc_at bigint, doc_words array<bigint>, seed array<bigint>, at array<bigint>"), "regions")
    hits = (regions.select("doc_id", "doc_at", F.explode(F.arrays_zip("seed", "at")).alias("s"))
            .select("doc_id", "doc_at", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
            .join(known, "seed").select("doc_id", "doc_at", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    pairs = (hits.join(items.select("item_id", "item_words"), "item_id")
             .join(regions.select("doc_id", "doc_at", "doc_words"), ["doc_id", "doc_at"]))
    found = pairs.mapInArrow(_verify, "doc_id bigint, item_id bigint, doc_word bigint, n_words bigint, n_equal bigint")
    longest = F.max(F.struct("n_equal", "n_words", (-F.col("doc_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("doc_word"), "best.n_words", "best.n_equal")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in a data folder's documents."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
