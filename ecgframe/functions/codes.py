"""Diagnosis code parsing: statement dictionary literals and SNOMED code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_MAP_TYPE = "map<string,double>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code_map(literal: str | Column) -> Column:
    """``{'NORM': 100.0, 'SR': 0.0}`` -> map<string,double>; '{}' -> empty map.

    The JSON reader accepts single-quoted keys, so the literal parses natively.
    It keeps a repeated key twice, so the map is rebuilt from its entries,
    which applies the session's duplicate-key policy (the last value wins
    under ``session.prepare``, as in a Python literal).
    """
    parsed = F.from_json(_col(literal), CODE_MAP_TYPE,
                         {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"})
    return F.map_from_entries(F.map_entries(parsed))


def parse_code_list(literal: str | Column) -> Column:
    """``['A', 'B']`` -> array<string>."""
    return F.from_json(_col(literal), "array<string>", {"allowSingleQuotes": "true"})


def code_keys(literal: str | Column) -> Column:
    """The statement codes of a dictionary literal, in written order."""
    return F.coalesce(F.map_keys(parse_code_map(literal)), F.array().cast("array<string>"))


def split_code_text(text: str | Column) -> Column:
    """Split on ',' or ';', trim each piece, drop empty pieces; order and repeats kept."""
    pieces = F.split(F.coalesce(_col(text), F.lit("")), "[,;]")
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def strip_leading_zeros(code: Column) -> Column:
    """'0123' -> '123'; a code of zeros only keeps one '0'."""
    stripped = F.regexp_replace(code, "^0+", "")
    return F.when((stripped == "") & (code != ""), F.lit("0")).otherwise(stripped)


def normalized_code_set(text: str | Column) -> Column:
    """Codes with leading zeros stripped, as a sorted set."""
    return F.array_sort(F.array_distinct(
        F.transform(split_code_text(text), strip_leading_zeros)))
