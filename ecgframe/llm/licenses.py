"""Recognise licence texts by the digest of their canonical form.

Licence texts differ in case, punctuation, line breaks, spelling and the name of
the copyright holder. These are normalised away, and what is left is looked up among
the digests of known texts: as a whole, and each run of lines as long as a known text.
"""

from __future__ import annotations

import hashlib
import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents
from ecgframe.llm.words import find_words, per_slice, text_bytes

#: Usual notices, as publishers put them under a work.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0."),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Released under the BSD 3-Clause License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-ShareAlike 4.0 International License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.",
                "Released under the GNU General Public License, version 3."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
}

#: Headings that stand above a licence's terms, besides the one in its file.
HEADINGS = {"BSD-2-Clause": ("The BSD 2-Clause License", "Simplified BSD License"),
            "BSD-3-Clause": ("The BSD 3-Clause License", "New BSD License", "BSD License"),
            "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")}

#: Words that count as the same in a licence; they may stand on two lines.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
             "authorised": "authorized", "favour": "favor", "honour": "honor", "fulfil": "fulfill",
             "merchantibility": "merchantability", r"per\s+cent": "percent", r"copyright(\s+)holder": "copyright$1owner",
             r"(neither\s+the\s+name\s+of\s)[^\n\r]{1,200}?(?:[\n\r]+[^\n\r]{0,200}?)?(\snor\s+the\s+name)": "$1$2"}


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; empty and copyright lines go."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n\r]+", " ")
    for written, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{written}(?=s?\b)", usual)
    lines = F.transform(F.split(plain, r"[\r\n]+"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(r"^(c )?copyright( c)? .*\d{4}|^all rights reserved$"))


def digest(canonical: Column) -> Column:
    """The digest that canonical texts are compared by."""
    return F.sha2(canonical, 256)


def full_texts() -> list[tuple[str, str]]:
    """The built-in full licence texts, with and without their heading and appendix."""
    found = []
    for file in sorted((files("ecgframe.llm") / "license_texts").iterdir(), key=lambda file: file.name):
        name, (heading, terms, appendix) = file.name.removesuffix(".txt"), file.read_text("utf-8").split("%%\n")
        for above in ("", heading, *HEADINGS.get(name, ())):
            found += [(name, f"{above}\n{terms}\n{below}") for below in {"", appendix}]
    found += [("MIT", f"{above}\n{NOTICES['MIT'][-1]}") for above in HEADINGS["MIT"]]
    # Short licences also number their conditions with marks, which the canonical form drops.
    return found + [(name, re.sub(r"(?m)^\s*\d\. ", "* ", text)) for name, text in found if name.startswith("BSD")]


def known_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as a table (license, text)."""
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(notices + full_texts(), "license string, text string")


def _find_runs(names: dict[str, str], sizes: np.ndarray, hashes: np.ndarray):
    """Licences that stand on lines of their own: runs of lines that have the size and
    hash of a known text, looked up by their digest in ``names``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = text_bytes(batch["text"])
        words = find_words(pc.replace_substring(batch["text"], "\n", " "))
        stop = np.zeros(len(data) + 1, bool)
        stop[np.append(np.flatnonzero(data == 10), at[1:])] = True
        start = np.unique(np.append(np.flatnonzero(data == 10) + 1, at[:-1]))
        row = np.searchsorted(at, start, "right") - 1
        start, row = start[row < batch.num_rows], row[row < batch.num_rows]
        found = [set() for _ in range(batch.num_rows)]
        for size in sizes:
            fits = np.flatnonzero(start + size <= at[row + 1])
            fits = fits[stop[start[fits] + size]]
            fits = fits[np.isin(words.span_hash(start[fits], start[fits] + size), hashes)]
            for i in fits:
                text = words.data[start[i]:start[i] + size].tobytes()
                found[row[i]].add(names.get(hashlib.sha256(text).hexdigest()))
        return pa.record_batch({"doc_id": batch["doc_id"], "digest": batch["digest"], "line_licenses": pa.array(
            [sorted(licenses - {None}) for licenses in found], pa.list_(pa.string()))})
    return per_slice(run)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every document, whole and by runs of lines, among known licence texts.

    ``docs`` needs doc_id and text, ``known`` license and text; every task holds the
    known texts' digests, so they should be a list of licences, not a corpus. Returns
    one row per input row: doc_id, digest (of the canonical text), text_license (the
    licence that the whole text is, or null) and line_licenses (sorted names of those
    that stand on lines of their own). Rows that have no id or share one are judged one
    by one. A null text has a null digest and no licence. If two licences have the
    same text, the first name counts.
    """
    known = (known.select("license", F.array_join(canonical_lines(F.col("text")), " ").alias("text"))
             .filter("text <> '' and license is not null").groupBy("text").agg(F.min("license").alias("license"))
             .withColumn("digest", digest(F.col("text"))))
    table = known.toArrow().combine_chunks()
    at = text_bytes(table["text"])[1]
    names = dict(zip(table["digest"].to_pylist(), table["license"].to_pylist(), strict=True))
    runs = _find_runs(names, np.unique(np.diff(at)), find_words(table["text"]).span_hash(at[:-1], at[1:]))
    lines = docs.select(F.col("doc_id").cast("bigint"), canonical_lines(F.col("text")).alias("lines"))
    scanned = lines.select("doc_id", digest(F.array_join("lines", " ")).alias("digest"),
                           F.array_join("lines", "\n").alias("text")).mapInArrow(
        runs, "doc_id bigint, digest string, line_licenses array<string>")
    return scanned.join(F.broadcast(known.select("digest", "license")), "digest", "left").select(
        "doc_id", "digest", F.col("license").alias("text_license"), "line_licenses")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in a data folder's documents, by the built-in notices and texts."""
    return scan_licenses(documents(spark, data_dir), known_notices(spark))
