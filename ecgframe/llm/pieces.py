"""SentencePiece encoding and decoding of whole text columns with NumPy.

Words of equal length advance together, one character at a time. The hashes of
all substrings are probed in the sorted keys of the model's pieces, and for each
place the piece that ends the best segmentation up to there is stored; following
these back from the end gives the pieces.

A BPE model has no scores to add up: it joins neighbours in the order of its
merges. Its segmentation is the only one in which no two neighbours would have been
joined, in part or whole, before they took their final form. So a piece may follow another only if the
pair passes that test, and the longest piece that passes is the best one.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents
from ecgframe.llm.words import WordCache, find_words, mix, slices

SPACE = "▁"
#: Distinct words whose pieces a worker process remembers.
CACHED_WORDS = 3_000_000
_ODD = 0x9E3779B97F4A7C15


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)


def _substring_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all substrings of ``size`` characters of each row of ``codes``."""
    total = np.zeros((len(codes), codes.shape[1] - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(_ODD) + codes[:, k:codes.shape[1] - size + 1 + k] + np.uint64(1)
    return mix(total + np.uint64(size))


@dataclass
class PieceModel:
    """A BPE piece model as arrays. Pieces are numbered in the order in which they can
    arise: single characters first, then joined pieces by merge order."""

    keys: np.ndarray        # sorted hashes of the pieces
    number: np.ndarray      # the piece number of each key
    ids: np.ndarray         # the model's id for each number
    left: np.ndarray        # the two pieces that a piece is joined from; a character is its own
    right: np.ndarray
    pairs: np.ndarray       # sorted left * count + right of all pairs that join
    joined: np.ndarray      # and the piece that each gives
    byte_ids: np.ndarray    # ids of the 256 byte pieces
    spelling: list[bytes]   # the bytes of each id, white space as a space
    longest: int

    def __post_init__(self) -> None:
        # Pairs met before with the answer in the lowest bit; a new pair takes an old one's place.
        self.met = np.full(1 << 20, -1, np.int64)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece BPE model with byte fallback and no text normalisation."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in byte_ids) or model.encode("a ﬁ  b", out_type=str)[-2:] == ["fi", "b"]:
            raise ValueError("the model must have byte pieces and leave texts as they are")
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                                 or model.is_unused(i))]
        normal.sort(key=lambda i: (len(names[i]) > 1, -model.get_score(i)))
        place = {names[i]: n for n, i in enumerate(normal)}
        left, right = np.arange(len(normal) + 1), np.arange(len(normal) + 1)
        reachable = np.ones(len(normal), bool)
        pairs = {}
        for name, n in place.items():
            parts = list(name)
            while len(parts) > 1:
                order = [place.get(a + b, size) for a, b in zip(parts, parts[1:], strict=False)]
                best = min(order)
                if best == size:
                    break
                at = order.index(best)
                last = parts[at:at + 2]
                parts[at:at + 2] = ["".join(last)]
            if len(parts) > 1:
                reachable[n] = False
            elif len(name) > 1:
                left[n], right[n] = (place[p] for p in last)
            for cut in range(1, len(name)):
                if name[:cut] in place and name[cut:] in place:
                    pairs[place[name[:cut]] * (len(normal) + 1) + place[name[cut:]]] = n
        found = sorted(pairs)
        keys = np.array([_substring_keys(_codes([names[i]])[None], len(names[i]))[0, 0] for i in normal])
        numbers = np.flatnonzero(reachable)
        numbers = numbers[np.argsort(keys[numbers])]
        spelling = [b"" if model.is_control(i) or model.is_unknown(i) else names[i].replace(SPACE, " ").encode()
                    for i in range(size)]
        for b, i in enumerate(byte_ids):
            spelling[i] = bytes([b])
        return cls(keys[numbers], numbers, np.array(normal), left, right, np.array(found),
                   np.array([pairs[p] for p in found]), byte_ids, spelling, max(len(names[i]) for i in normal))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.number[at], -1)

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether pieces can stand side by side when all merges are done."""
        pair = first * (len(self.ids) + 1) + second
        slot = (pair * 0x9E3779B97F4A7C1 >> 40) & (len(self.met) - 1)
        held = self.met[slot]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            held[new] = pair[new] << 1 | self._test_pairs(first[new], second[new])
            self.met[slot[new]] = held[new]
        return held & 1 == 1

    def _test_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The test behind ``may_follow``.

        The merges that made the two are taken back, the latest first. If at some point
        the parts that then touch join earlier than the merge taken back, they would
        have been joined, and the pair cannot arise."""
        good = np.ones(len(first), bool)
        at, limit = np.arange(len(first)), np.full(len(first), np.iinfo(np.int64).max)
        first, second = first.astype(np.int64), second.astype(np.int64)
        while len(at):
            pair = first * (len(self.ids) + 1) + second
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            bad = (self.pairs[found] == pair) & (self.joined[found] < limit)
            good[at[bad]] = False
            cut_first = (first > second) & (self.right[first] != first) | (self.left[second] == second)
            done = bad | (cut_first & (self.right[first] == first))
            limit = np.where(cut_first, first, second + 1)[~done]
            first, second = (np.where(cut_first, self.right[first], first)[~done],
                             np.where(cut_first, second, self.left[second])[~done])
            at = at[~done]
        return good

    def _segment(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of equal length: a row of numbers each, and which are used.
        A character without a piece has the number one past the last."""
        codes = _codes(words).reshape(len(words), size)
        ending = [self._find(_substring_keys(codes, n)) for n in range(1, min(size, self.longest) + 1)]
        ending[0] = np.where(ending[0] < 0, len(self.ids), ending[0])
        last, length = np.zeros((len(words), size + 1), np.int64), np.zeros((len(words), size + 1), np.int64)
        for end in range(1, size + 1):
            open_rows = np.arange(len(words))
            for n in range(min(end, len(ending)), 0, -1):
                piece = ending[n - 1][open_rows, end - n]
                rows = np.flatnonzero(piece >= 0)
                if end > n:
                    rows = rows[self.may_follow(last[open_rows[rows], end - n], piece[rows])]
                last[open_rows[rows], end], length[open_rows[rows], end] = piece[rows], n
                open_rows = np.delete(open_rows, rows)
        used, place = np.zeros((len(words), size + 1), bool), np.full(len(words), size)
        rows = np.arange(len(words))
        while len(rows):
            used[rows, place[rows]] = True
            place[rows] -= length[rows, place[rows]]
            rows = rows[place[rows] > 0]
        return last[:, 1:], used[:, 1:]

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, in which spaces are written as U+2581, and
        how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        found: list[tuple[np.ndarray, np.ndarray]] = []
        count = np.zeros(len(words), np.int64)
        for size in np.unique(sizes[sizes > 0]).tolist():
            whole = order[np.searchsorted(sizes[order], size):np.searchsorted(sizes[order], size, "right")]
            step = max(200_000 // size, 1)
            for at in range(0, len(whole), step):
                rows = whole[at:at + step]
                number, used = self._segment([words[i] for i in rows.tolist()], size)
                odd = (number == len(self.ids)).any(1)
                for row in np.flatnonzero(odd).tolist():
                    ids = self._with_bytes(words[rows[row]], number[row], used[row])
                    found.append((rows[row:row + 1], ids))
                    count[rows[row]] = len(ids)
                rows, number, used = rows[~odd], number[~odd], used[~odd]
                count[rows] = used.sum(1)
                found.append((rows, self.ids[number[used]]))
        out, start = np.empty(count.sum(), np.int32), np.cumsum(count) - count
        for rows, ids in found:
            before = np.cumsum(count[rows]) - count[rows]
            out[np.arange(len(ids)) + np.repeat(start[rows] - before, count[rows])] = ids
        return out, count

    def _with_bytes(self, word: str, number: np.ndarray, used: np.ndarray) -> np.ndarray:
        ids: list[int] = []
        for place in np.flatnonzero(used).tolist():
            if number[place] == len(self.ids):
                ids += self.byte_ids[list(word[place].encode())].tolist()
            else:
                ids.append(int(self.ids[number[place]]))
        return np.array(ids, np.int32)


class PieceEncoder:
    """Encodes text columns and remembers the pieces of the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.cache = WordCache(np.int32, CACHED_WORDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null or empty text has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        empty = pc.fill_null(pc.equal(texts, ""), True)
        words = find_words(pc.binary_join_element_wise(
            pc.if_else(empty, "", " "), pc.fill_null(texts, ""), ""))
        data, edges = words.data, words.text_at
        # A unit is a run of spaces with the word after it. Other ASCII white space
        # has no piece but its byte, so it always stands alone.
        control = (data >= 9) & (data <= 13)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = control | (data == 32)
        cut[1:-1] &= control[1:] | (data[:-1] != 32)
        cut[1:][control] = True
        cut[edges] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))[:len(start)]

        def learn(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            spans = zip(start[new].tolist(), end[new].tolist(), strict=True)
            return self.model.segment([raw[a:b].decode().replace(" ", SPACE) for a, b in spans])

        ids, after = self.cache.encode(words.span_hash(start, end), learn)
        return pa.ListArray.from_arrays(after[np.searchsorted(start, edges)].astype(np.int32), ids)


@functools.cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(PieceModel.load(path))


def decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids. Bytes that are no UTF-8 become U+FFFD."""
    size = np.fromiter(map(len, model.spelling), np.int64, len(model.spelling))
    start, flat = np.cumsum(size) - size, ids.flatten().to_numpy(zero_copy_only=False)
    after = np.concatenate([[0], np.cumsum(size[flat])])
    spelt = np.frombuffer(b"".join(model.spelling), np.uint8)
    data = spelt[np.arange(after[-1]) + np.repeat(start[flat] - after[:-1], size[flat])].tobytes()
    edges = after[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))])].tolist()
    return pa.array([data[a + (data[a:a + 1] == b" "):b].decode(errors="replace")
                     for a, b in zip(edges, edges[1:], strict=False)], pa.string())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with a column ``ids``: the SentencePiece ids of its column text.

    The ids equal those of the SentencePiece library. A null or empty text gives an
    empty list. The other columns stay as they are; one that is named ``ids`` is replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("ids", _encoder(model_path).encode(batch["text"]))

    return docs.drop("ids").mapInArrow(run, docs.drop("ids").withColumn("ids", F.expr("cast(null as array<int>)")).schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its column ids spells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part.append_column("decoded", decode_ids(_encoder(model_path).model, part["ids"]))

    return encoded.drop("decoded").mapInArrow(
        run, encoded.drop("decoded").withColumn("decoded", F.expr("cast(null as string)")).schema)


def check_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode texts and decode them again in one pass.

    Returns doc_id, n_pieces, ids and exact: whether the decoded text equals the
    document's. It does for every text without U+2581, which the model uses for spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in slices(batches):
            ids = encoder.encode(batch["text"])
            exact = pc.equal(decode_ids(encoder.model, ids), pc.fill_null(batch["text"], ""))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                                   "ids": ids, "exact": exact})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_pieces bigint, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode a data folder's documents and check that they decode to the same texts.
    The model's folder defaults to ``TOKENIZER_DIR``."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return check_pieces(documents(spark, data_dir), model)
