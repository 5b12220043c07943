"""Readers and writers for the metadata files corpora ship with: headered CSV,
JSON record arrays, JSON dictionaries and line lists, record listings, and
per-split outputs. Every reader takes a declared schema where the format
allows, so no job pays for schema inference and drifted files fail loudly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   all_strings: bool = False, multiline: bool = False) -> DataFrame:
    """Headered CSV with a declared schema (or every column as a string).

    ``multiline`` is only for files whose quoted cells hold line breaks: it
    stops Spark from splitting a file across tasks.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif not all_strings:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str
                      ) -> DataFrame:
    """A JSON array of records (for example annotations with label lists)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_dictionary(spark: SparkSession, path: str, value_type: str = "string"
                         ) -> DataFrame:
    """One JSON object per file -> (key, value) rows."""
    text = spark.read.text(path, wholetext=True)
    as_map = F.from_json("value", f"map<string,{value_type}>")
    return text.select(F.explode(as_map).alias("key", "value"))


def read_line_list(spark: SparkSession, path: str) -> DataFrame:
    """A text file -> (line_no, value) rows, 0-based in file order, values
    stripped. The file is read whole, so numbering needs no ordering step."""
    text = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")
    return text.select(F.posexplode(lines).alias("line_no", "value")).select(
        F.col("line_no").cast("int"), F.trim("value").alias("value"))


def list_records(spark: SparkSession, root: str, extension: str = ".mat") -> DataFrame:
    """Record files below ``root`` (recursively) whose name ends in
    ``extension``: (record, path), record being the path relative to ``root``
    without the extension. Only file metadata is read, never contents."""
    base = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{extension}").load(root).select("path"))
    rel = F.regexp_replace("path", "^.*?" + _regex_literal(base), "")
    return files.select(F.regexp_replace(rel, _regex_literal(extension) + "$", "")
                        .alias("record"), "path")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def write_splits(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                 split_col: str = "split", fmt: str = "parquet") -> None:
    """Write ``columns`` (all by default) partitioned by split, so readers of
    one split read only its files."""
    out = df.select(*(list(columns) + [split_col])) if columns else df
    out.write.mode("errorifexists").partitionBy(split_col).format(fmt) \
        .option("header", "true").save(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write records as JSON lines."""
    df.write.mode("errorifexists").json(path)
