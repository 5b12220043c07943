"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a mask with one bit for each language. The slots of
an n-gram, combined by AND, name all languages that contain it. A document's
language is the one that holds most of its n-grams, after the share that the
filter's false positives add to each language is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, share
from ecgframe.llm.words import mix, per_slice, slices, text_bytes

#: Slots of the smallest filter, and slots for each n-gram of the language that has most.
FILTER_SLOTS = 1 << 20
NGRAM_SLOTS = 24
HASHES = 3
#: Share of a language's n-grams that one must have to count, so that a larger corpus
#: adds no misprints to the filter. At most a million n-grams of a language can reach it.
LEAST_SHARE = 1e-6

# Letters fold to lower case; every other ASCII byte counts as a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of each text, from the space before a word to the one
    after it, and their texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    space = pa.scalar(" ")
    data, at = text_bytes(pc.binary_join_element_wise(space, pc.fill_null(texts, ""), space, ""))
    data = _FOLD[data].astype(np.uint32)
    if len(data) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    gram = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    keep = (row[:-3] == row[3:]) & (data[1:-2] != 32)
    return gram[keep], row[:-3][keep]


def _slots(gram: np.ndarray, slots: int) -> np.ndarray:
    code = mix(gram.astype(np.uint64))
    step = code >> np.uint64(32) | np.uint64(1)
    return np.stack([(code + np.uint64(i) * step & np.uint64(slots - 1)).astype(np.int64) for i in range(HASHES)])


@dataclass
class LanguageFilter:
    """The filter's slots (one byte for eight languages) and each language's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], gram: np.ndarray, language: np.ndarray) -> LanguageFilter:
        most = int(np.bincount(language).max()) if len(language) else 0
        slots = max(FILTER_SLOTS, 1 << (NGRAM_SLOTS * most).bit_length())
        masks = np.zeros((slots, (len(languages) + 7) // 8), np.uint8)
        for i in range(len(languages)):
            masks[_slots(gram[language == i], slots).ravel(), i // 8] |= np.uint8(1 << (i % 8))
        held = np.array([(masks[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
        return cls(languages, masks, held ** HASHES)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that the language contains."""
        gram, row = ngrams(texts)
        slot = _slots(gram, len(self.masks))
        found = self.masks[slot[0]]
        for more in slot[1:]:
            found = found & self.masks[more]
        total = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        hits = np.stack([np.bincount(row, found[:, i // 8] >> (i % 8) & 1, len(texts))
                         for i in range(len(self.languages))], 1)
        return np.clip((hits / total[:, None] - self.false_rate) / (1 - self.false_rate), 0, 1)


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            gram, row = ngrams(batch["text"])
            language = pc.index_in(batch["lang"], pa.array(languages, pa.string())).to_numpy()
            key, n = np.unique(gram.astype(np.int64) << 16 | language[row], return_counts=True)
            yield pa.record_batch({"gram": key >> 16, "language": key & 0xFFFF, "n": n})
    return run


def fit_language_filter(docs: DataFrame) -> LanguageFilter:
    """Learn the n-grams of every value of ``lang`` from the texts that carry it.

    An n-gram counts for a language if it is at least a fifth as frequent there as
    in the language that uses it most, so that stray words of other languages don't
    blur the filter. It must also make up a millionth of its language and occur
    twice. Rows without a text or a language are left out.
    """
    docs = docs.filter("text is not null and lang is not null")
    languages = [r["lang"] for r in docs.select("lang").distinct().orderBy("lang").collect()]
    if len(languages) > 65_536:
        raise ValueError("lang has more than 65,536 values; it should name languages")
    counts = (docs.select("text", "lang").mapInArrow(_count(languages), "gram bigint, language bigint, n bigint")
              .groupBy("gram", "language").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    chosen = (counts.join(F.broadcast(totals), "language").withColumn("rate", rate)
              .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
              .filter(f"n > 1 and rate * 5 >= top and rate >= {LEAST_SHARE}").select("gram", "language").toArrow())
    return LanguageFilter.build(languages, chosen["gram"].to_numpy(), chosen["language"].to_numpy())


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, at = text_bytes(texts)
    found = np.concatenate([[0], np.cumsum((data < 128) & (_FOLD[data] != 32))])
    held = found[at[1:]] > found[at[:-1]]
    for i in np.flatnonzero(~held):
        text = texts[i].as_py()
        held[i] = text is not None and any(c.isalpha() for c in text)
    return held


def predict_languages(docs: DataFrame, model: LanguageFilter, also: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, and the columns that ``also`` names.

    ``score`` is the corrected share of the text's n-grams that the language
    contains. Texts that are null or have no letter are ``und`` with score 0, and so
    is every text when nothing was learnt. Ties go to the first name.
    """
    names = np.array([*model.languages, "und"], object)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.arange(batch.num_rows)
        shares = np.concatenate([model.shares(batch["text"]), np.zeros((batch.num_rows, 1))], 1)
        best = shares[:, :max(len(model.languages), 1)].argmax(1)
        best = np.where(_has_letter(batch["text"]), best, len(model.languages))
        return pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names[best], pa.string()),
                                "score": shares[rows, best], **{name: batch[name] for name in also}})

    schema = ["doc_id bigint, lang_pred string, score double",
              *(f"{name} {docs.schema[name].dataType.simpleString()}" for name in also)]
    return docs.select(F.col("doc_id").cast("bigint"), "text", *also).mapInArrow(per_slice(predict), ", ".join(schema))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of a data folder's documents.

    The filter learns from the documents whose id's crc32 leaves a remainder other
    than 2 when divided by 4; the others are marked ``held_out``.
    """
    docs = documents(spark, data_dir)
    held_out = share("doc_id", 4) == 2
    found = predict_languages(docs, fit_language_filter(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
