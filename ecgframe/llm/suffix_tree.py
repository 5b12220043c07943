"""Language-model scores from a probabilistic suffix tree over the letters of words.

The tree keeps those contexts of up to four symbols after which the next symbol is
distributed clearly otherwise than after the shorter context. A text is scored by
the longest kept context before each symbol. Beside this score stands that of a
plain word-frequency model, which needs the count of every word of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, share, stored
from ecgframe.llm.words import Words, find_words, slices

DEPTH = 4
SYMBOLS = 64
#: Symbols 0 to 60 are the most frequent bytes; all rarer bytes share the next one.
OTHER, GAP, END = 61, 62, 63
#: The bytes that stand for a gap between words and the end of a text; no word holds them.
GAP_BYTE, END_BYTE = 32, 10
#: Nats that a context must save on the training texts to be kept.
MIN_GAIN = 30.0
#: Most frequent words whose counts every task holds; counts of other words are joined.
COMMON_WORDS = 1 << 18
#: Contexts whose distributions are worked out at once.
PART = 1 << 16
ADDED = 0.1


def spell(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte string in which each word is followed by a gap and each
    text by an end, and the place where each word starts."""
    size = words.end - words.start + 1
    before = np.concatenate([[0], np.cumsum(size)])
    start = before[:-1] + words.row
    out = np.full(int(before[-1]) + len(words.text_at) - 1, END_BYTE, np.uint8)
    word = np.repeat(np.arange(len(size)), size)
    letter = np.arange(before[-1]) - before[word]
    byte = words.data[np.minimum(words.start[word] + letter, len(words.data) - 1)]
    out[start[word] + letter] = np.where(letter == size[word] - 1, GAP_BYTE, byte)
    return out, start


def _grams(symbols: np.ndarray, bits: int, end: int) -> np.ndarray:
    """For each symbol, the four before it in its text and itself in one number, the
    symbol in the lowest bits. Before a text stand ends."""
    closed = np.concatenate([[0], np.flatnonzero(symbols == end) + 1])
    place = np.arange(len(symbols)) - np.repeat(closed[:-1], np.diff(closed))
    total = symbols.astype(np.int64)
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(symbols), end, np.int64)
        earlier[back:] = np.where(place[back:] >= back, symbols[:-back], end)
        total |= earlier << (bits * back)
    return total


class _Counter:
    """Counts keys over a task, merging now and then to stay small."""

    def __init__(self) -> None:
        self.keys, self.counts, self.size = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0

    def add(self, keys: np.ndarray) -> None:
        key, n = np.unique(keys, return_counts=True)
        self.keys.append(key)
        self.counts.append(n)
        self.size += len(key)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.__init__()
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return keys[start], np.add.reduceat(counts, start) if len(start) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, words = _Counter(), _Counter()

    def rows(counter: _Counter, word: bool) -> pa.RecordBatch:
        key, n = counter.take()
        return pa.record_batch({"word": np.full(len(key), word), "key": key, "n": n})

    for batch in slices(batches):
        found = find_words(batch["text"], lower=True)
        words.add(found.hash.view(np.int64))
        grams.add(_grams(spell(found)[0], 8, END_BYTE))
        for counter, word in ((grams, False), (words, True)):
            if counter.size > 4_000_000:
                yield rows(counter, word)
    yield rows(grams, False)
    yield rows(words, True)


@dataclass
class SuffixTree:
    """Kept contexts with the smoothed log10 probabilities of each next symbol.

    State 0 is the empty context. ``symbol`` gives each byte's symbol and ``within``
    its log10 probability among the bytes of that symbol."""

    symbol: np.ndarray
    within: np.ndarray
    length: np.ndarray
    context: np.ndarray
    log_next: np.ndarray

    def states(self) -> np.ndarray:
        """The state of every possible context: its longest ending that was kept."""
        table = np.zeros(SYMBOLS ** DEPTH, np.min_scalar_type(len(self.length)))
        for length in range(1, DEPTH + 1):
            kept = np.flatnonzero(self.length == length)
            table.reshape(-1, SYMBOLS ** length)[:, self.context[kept]] = kept
        return table

    def score(self, words: Words, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities of each word with the gap after it, and of each text's end,
        both after all that stands before them in the text."""
        text, start = spell(words)
        gram = _grams(self.symbol[text], 6, END)
        each = self.log_next[states[gram >> 6], gram & 63] + self.within[text]
        total = np.concatenate([[0], np.cumsum(each, dtype=np.float64)])
        return total[start + words.end - words.start + 1] - total[start], each[text == END_BYTE]


def fit_suffix_tree(grams: DataFrame) -> SuffixTree:
    """Build the tree from (key, n), the counts of five-byte strings.

    A context is kept if the divergence of its next symbols from those of the context
    one shorter, times its count, is at least ``MIN_GAIN``; nothing else limits their
    number. Each distribution is smoothed by that of the longest shorter context kept."""
    counts = np.zeros(256)
    for row in grams.groupBy((F.col("key") % 256).alias("byte")).agg(F.sum("n").alias("n")).collect():
        counts[row["byte"]] = row["n"]
    letters = counts.copy()
    letters[[GAP_BYTE, END_BYTE]] = -1
    frequent = np.argsort(-letters, kind="stable")[:OTHER]
    symbol = np.full(256, OTHER, np.uint8)
    symbol[frequent] = np.arange(OTHER)
    symbol[GAP_BYTE], symbol[END_BYTE] = GAP, END
    within, rare = np.zeros(256), symbol == OTHER
    within[rare] = np.log10((counts[rare] + 0.5) / (counts[rare] + 0.5).sum())

    code = F.array(*[F.lit(int(s)) for s in symbol])
    parts = [F.shiftleft(code[F.shiftright("key", 8 * back).bitwiseAND(255).cast("int")], 6 * (back - 1))
             for back in range(1, DEPTH + 1)]
    context = parts[0]
    for part in parts[1:]:
        context = context.bitwiseOR(part)
    level = stored(grams.select(context.alias("context"), code[(F.col("key") % 256).cast("int")].alias("next"), "n")
                   .groupBy("context", "next").agg(F.sum("n").alias("n")), "contexts")
    kept = []
    for length in range(DEPTH, 0, -1):
        shorter = F.col("context").bitwiseAND(SYMBOLS ** (length - 1) - 1)
        parent = level.groupBy(shorter.alias("shorter"), "next").agg(F.sum("n").alias("m"))
        parent = parent.withColumn("all", F.sum("m").over(Window.partitionBy("shorter")))
        kept.append(level.withColumn("shorter", shorter).join(parent, ["shorter", "next"]).groupBy("context").agg(
            F.sum(F.col("n") * F.log(F.col("n") * F.col("all") / F.col("m"))).alias("fit"), F.sum("n").alias("total"),
            F.collect_list("next").alias("next"), F.collect_list("n").alias("n"))
            .select(F.lit(length).alias("length"), "context", "next", "n", "total",
                    (F.col("fit") - F.col("total") * F.log("total")).alias("gain")).filter(F.col("gain") >= MIN_GAIN))
        level = parent.select(F.col("shorter").alias("context"), "next", F.col("m").alias("n"))
    found = kept[0]
    for more in kept[1:]:
        found = found.union(more)
    found = found.select("length", "context", "next", "n").toArrow().sort_by(
        [("length", "ascending"), ("context", "ascending")]).combine_chunks()

    length = np.append(0, found["length"].to_numpy()).astype(np.int64)
    contexts = np.append(0, found["context"].to_numpy()).astype(np.int64)
    lists, more = found["next"].combine_chunks(), found["n"].combine_chunks()
    at, following, n = lists.offsets.to_numpy(), lists.flatten().to_numpy(), more.flatten().to_numpy()
    whole = np.bincount(symbol, counts, SYMBOLS) + 0.5
    probability = np.zeros((len(length), SYMBOLS), np.float32)
    probability[0] = whole / whole.sum()
    tree = SuffixTree(symbol, within, length, contexts, probability)
    for size in range(1, DEPTH + 1):
        tree.length = np.where(length < size, length, -1)
        states, same = tree.states(), np.flatnonzero(length == size)
        # A part of the contexts at a time, so that the counts stay small beside the tree.
        for here in np.split(same, range(PART, len(same), PART)):
            if not len(here):
                continue
            own = slice(at[here[0] - 1], at[here[-1]])
            seen = np.zeros((len(here), SYMBOLS))
            seen[np.repeat(np.arange(len(here)), np.diff(at[here[0] - 1:here[-1] + 1])), following[own]] = n[own]
            kinds = (seen > 0).sum(1, keepdims=True)
            parent = states[contexts[here] & (SYMBOLS ** (size - 1) - 1)]
            probability[here] = (seen + kinds * probability[parent]) / (seen.sum(1, keepdims=True) + kinds)
    return SuffixTree(symbol, within, length, contexts, np.log10(probability, out=probability))


@dataclass
class WordCounts:
    """Counts of the most frequent training words, by sorted hash, and of all tokens."""

    hash: np.ndarray
    count: np.ndarray
    ends: int
    tokens: int
    kinds: int

    def look_up(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is among the frequent ones, and its count."""
        if not len(self.hash):
            return np.zeros(len(hashed), bool), np.zeros(len(hashed), np.int64)
        at = np.minimum(np.searchsorted(self.hash, hashed), len(self.hash) - 1)
        found = self.hash[at] == hashed
        return found, np.where(found, self.count[at], 0)


def _score_rows(model, common):
    """Score texts as far as the frequent words go; each other word is left with its
    spelling's probability, for its count to be joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, known = None, common.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            states = model.value.states() if states is None else states
            words = find_words(batch["text"], lower=True)
            hashed, n = words.hash.view(np.int64), batch.num_rows
            found, count = known.look_up(hashed)
            spelt, ending = model.value.score(words, states)
            mixed = np.log10(np.maximum(count, 1) + known.kinds * 10 ** spelt)
            last = np.log10(known.ends + known.kinds * 10 ** ending)
            rare = np.concatenate([[0], np.cumsum(~found)])[words.first].astype(np.int32)
            yield pa.record_batch({
                "row": row + np.arange(n), "doc_id": batch["doc_id"], "n_words": words.count,
                "n_found": np.bincount(words.row[found], minlength=n),
                "base": np.bincount(words.row, np.where(found, np.log10(count + ADDED), 0.0), n).astype(float),
                "score": last + np.bincount(words.row, np.where(found, mixed, 0.0), n),
                "rare": pa.ListArray.from_arrays(rare, hashed[~found]),
                "spelt": pa.ListArray.from_arrays(rare, spelt[~found].astype(np.float32))})
            row += n
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by models learnt from the texts of ``training``.

    A-Z fold to lower case; a text's tokens are its words and one end. Returns doc_id,
    n_tokens, n_known (tokens that the training texts hold), train_tokens, base_score
    (log10 probability by token frequency with 0.1 added to each count) and score.

    The score joins the suffix tree, which spells each token, to the tokens'
    frequencies: (count + kinds * p) / (all + kinds), with p the tree's probability of
    the token after the text before it and kinds the number of distinct tokens. A token
    that training lacks has count 0, so its spelling alone decides; the base score
    takes all such tokens for one.
    Null texts count as empty. Without training texts every token is unknown.
    """
    context = docs.sparkSession.sparkContext
    texts = training.select("text")
    counts = stored(texts.mapInArrow(_count, "word boolean, key bigint, n bigint")
                    .groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.filter("word").select(F.col("key").alias("hash"), F.col("n").alias("count"))
    n_words, n_kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n_ends = texts.count()
    n_train, n_kinds = n_words + n_ends, n_kinds + (n_ends > 0)
    common = words.orderBy(F.desc("count"), "hash").limit(COMMON_WORDS).toArrow().sort_by("hash")
    common = context.broadcast(WordCounts(common["hash"].to_numpy(), common["count"].to_numpy(),
                                          n_ends, n_train, max(n_kinds, 1)))
    model = context.broadcast(fit_suffix_tree(counts.filter("not word")))
    scored = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _score_rows(model, common), "row bigint, doc_id bigint, n_words bigint, n_found bigint, base double, "
        "score double, rare array<bigint>, spelt array<float>"), "scored")
    count, kinds = F.coalesce("count", F.lit(0)), float(max(n_kinds, 1))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "spelt")).alias("word"))
            .select("row", F.col("word.rare").alias("hash"), F.col("word.spelt").cast("double").alias("spelt"))
            .join(words, "hash", "left").groupBy("row").agg(
        F.count("count").alias("more_found"), F.sum(F.log10(count + ADDED)).alias("more_base"),
        # The power of a long word's probability may be 0, so its logarithm is used as it is.
        F.sum(F.when(count > 0, F.log10(count + kinds * F.pow(F.lit(10.0), "spelt")))
              .otherwise(F.col("spelt") + float(np.log10(kinds)))).alias("more_score")))
    tokens = F.col("n_words") + 1
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) + float(np.log10(n_ends + ADDED))
    return scored.drop("rare", "spelt").join(rare, "row", "left").select(
        "doc_id", tokens.alias("n_tokens"),
        (F.col("n_found") + F.coalesce("more_found", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (base - tokens * float(np.log10(n_train + ADDED * (n_kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) - tokens * float(np.log10(n_train + kinds)))
        .alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a data folder's documents. Those whose id's crc32 is a multiple of 10 are
    held out of the training texts."""
    docs = documents(spark, data_dir)
    held_out = share("doc_id", 10) == 0
    return score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
