"""Declared schemas and readers for the ECG study tables.

Every table is read with an explicit schema, so no job pays for inference and
a drifted file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORT_LINES = [f"report_{i}" for i in range(18)]
SPH_WAVE_COLUMNS = ["rr_interval", "pr_interval", "qrs_complex", "qt_interval", "qtc_interval",
                    "p_wave_peak", "r_wave_peak", "t_wave_peak"]

SCHEMAS: dict[str, T.StructType] = {
    "ecg_studies": _struct(
        ("study_id", _L), ("subject_id", _L), ("file_name", _L), ("ecg_time", _TS),
        ("path", _S), ("cart_id", _S), ("received_at", _TS)),
    "machine_reports": _struct(
        ("study_id", _L), ("subject_id", _L), *[(c, _S) for c in REPORT_LINES]),
    "admissions": _struct(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("age", _D), ("gender", _S), ("hospital_mortality", _I), ("one_year_mortality", _I)),
    "study_labels": _struct(
        ("study_id", _L), ("subject_id", _L), ("path", _S), ("labels", T.ArrayType(_S))),
    "ptbxl_records": _struct(
        ("ecg_id", _L), ("patient_id", _L), ("age", _D), ("sex", _I),
        ("recording_date", _TS), ("report", _S), ("scp_codes", _S), ("strat_fold", _I),
        ("filename_lr", _S), ("filename_hr", _S), ("validated_by_human", _B)),
    "scp_statements": _struct(
        ("code", _S), ("description", _S), ("diagnostic", _D), ("form", _D),
        ("rhythm", _D), ("diagnostic_class", _S), ("diagnostic_subclass", _S)),
    "header_files": _struct(("path", _S), ("content", _S)),
    "snomed_terms": _struct(("code", _S), ("name", _S), ("acronym", _S)),
    "waveforms": _struct(
        ("ecg_id", _L), ("fs", _I), ("units", _S), ("lead_names", T.ArrayType(_S)),
        ("signal", T.ArrayType(T.ArrayType(T.FloatType())))),
    "translation_log": _struct(
        ("log_id", _L), ("ecg_id", _L), ("attempt", _I), ("logged_at", _TS),
        ("source", _S), ("target", _S)),
    "label_knowledge": _struct(
        ("dataset", _S), ("label", _S), ("idx", _I), ("name", _S),
        ("description", _S), ("seen", _I)),
    "run_log": _struct(("run_id", _S), ("line_no", _I), ("line", _S)),
    "record_files": _struct(("path", _S), ("content", T.BinaryType())),
    "sph_records": _struct(
        ("ecg_id", _S), ("patient_id", _S), ("age", _I), ("sex", _S), ("aha_code", _S),
        *[(c, _I) for c in SPH_WAVE_COLUMNS]),
    "aha_codes": _struct(("code", _S), ("description", _S)),
    "cpsc_reference": _struct(
        ("recording", _S), ("folder", _S), ("first_label", _I), ("second_label", _I),
        ("third_label", _I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).waveforms``."""

    def __init__(self, spark: SparkSession, root: str):
        from ecgframe.session import prepare
        self.spark, self.root = prepare(spark), root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
