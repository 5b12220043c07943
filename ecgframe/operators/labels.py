"""Diagnosis labels: code roll-ups, counts, pruning, vocabularies, encodings.

Dictionaries (statements, label vocabularies) hold tens to hundreds of rows:
after a size check they are attached to each record as one map or ordered
array, and label sets are computed with array functions in a narrow
projection, so the record tables are never shuffled for a lookup. Frequent
label sets derived from the large tables are fetched once under a row bound
and placed in the plan as a hash set. Beyond the bounds the same functions
fall back to explode, join and regroup. Every output list is sorted or kept
in an explicit order, so no result depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecgframe.functions.codes import code_keys
from ecgframe.operators.arrays import each_element
from ecgframe.operators.lookup import keyed_rows, small_side
from ecgframe.operators.ranking import exact_rank

# A label set with up to this many entries is placed in the plan as a literal
# set; beyond it, label filters fall back to a shuffle join.
MAX_INLINE_LABELS = 5_000

TASKS = ("all", "diagnostic", "subdiagnostic", "superdiagnostic", "form", "rhythm")
MARKERS = ("delete", "delete_all")


def _sorted_set(values: Column) -> Column:
    return F.array_sort(F.array_distinct(values))


def record_codes(records: DataFrame, key: str = "ecg_id",
                 literal: str = "scp_codes", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record, statement code); records without codes keep one
    row with a null code so they survive later left joins."""
    return records.select(key, *carry, F.explode_outer(code_keys(literal)).alias("code"))


_STATEMENT_FIELDS = ("diagnostic", "form", "rhythm", "diagnostic_class", "diagnostic_subclass")


def _task_arrays(codes: Column, lookup) -> dict[str, Column]:
    """The six label sets of a record from its code array and a per-code
    statement lookup (code -> struct of flags and classes, or null)."""
    def flagged(flag: str) -> Column:
        return F.filter(codes, lambda c: F.coalesce(lookup(c)[flag] == 1.0, F.lit(False)))

    def classes(field: str) -> Column:
        return F.filter(F.transform(flagged("diagnostic"), lambda c: lookup(c)[field]),
                        lambda x: x.isNotNull())

    return {
        "all": _sorted_set(codes),
        "diagnostic": _sorted_set(flagged("diagnostic")),
        "subdiagnostic": _sorted_set(classes("diagnostic_subclass")),
        "superdiagnostic": _sorted_set(classes("diagnostic_class")),
        "form": _sorted_set(flagged("form")),
        "rhythm": _sorted_set(flagged("rhythm")),
    }


def rollup_wide(records: DataFrame, statements: DataFrame, key: str = "ecg_id",
                carry: tuple[str, ...] = (), max_inline: int = MAX_INLINE_LABELS) -> DataFrame:
    """One row per record with a sorted label set per task (six array columns).

    The statement dictionary (tens of rows, size checked) is attached to each
    record as one map by a scalar subquery, so the roll-up is a narrow,
    code-generated projection: no shuffle of the record table. A dictionary
    above ``max_inline`` rows is joined instead (explode, join, regroup).
    """
    stmts = statements.select("code", *_STATEMENT_FIELDS)
    n_codes = stmts.limit(max_inline + 1).count()
    codes = code_keys("scp_codes")
    if n_codes <= max_inline:
        as_map = stmts.select(F.map_from_entries(F.collect_list(F.struct(
            "code", F.struct(*_STATEMENT_FIELDS)))).alias("m")).select("m").scalar()
        staged = records.select(key, *carry, codes.alias("_codes")).withColumn("_stmts", as_map)
        arrays = _task_arrays(F.col("_codes"),
                              lambda c: F.try_element_at(F.col("_stmts"), c))
        return staged.select(key, *carry, *[v.alias(k) for k, v in arrays.items()])
    joined = record_codes(records, key, carry=carry).join(small_side(stmts), "code", "left")
    diag = F.col("diagnostic") == 1.0
    return joined.groupBy(key, *carry).agg(
        _sorted_set(F.collect_list("code")).alias("all"),
        _sorted_set(F.collect_list(F.when(diag, F.col("code")))).alias("diagnostic"),
        _sorted_set(F.collect_list(F.when(diag, F.col("diagnostic_subclass"))))
        .alias("subdiagnostic"),
        _sorted_set(F.collect_list(F.when(diag, F.col("diagnostic_class"))))
        .alias("superdiagnostic"),
        _sorted_set(F.collect_list(F.when(F.col("form") == 1.0, F.col("code")))).alias("form"),
        _sorted_set(F.collect_list(F.when(F.col("rhythm") == 1.0, F.col("code"))))
        .alias("rhythm"),
    )


def rollup_labels(records: DataFrame, statements: DataFrame,
                  tasks: tuple[str, ...] = TASKS, key: str = "ecg_id") -> DataFrame:
    """One row per (record, task): distinct, sorted labels and their number."""
    wide = rollup_wide(records, statements, key)
    per_task = F.array(*[
        F.struct(F.lit(t).alias("task"), F.col(t).alias("labels")) for t in tasks])
    return (each_element(wide, per_task, "t", (key,))
            .select(key, "t.task", "t.labels", F.size("t.labels").alias("n_labels")))


def task_labels(records: DataFrame, statements: DataFrame, task: str,
                key: str = "ecg_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """(key, *carry, labels) for one task."""
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}")
    return rollup_wide(records, statements, key, carry).select(
        key, *carry, F.col(task).alias("labels"))


def prune_by_record_frequency(labelled: DataFrame, min_samples: int,
                              labels: str = "labels") -> DataFrame:
    """Drop labels carried by at most ``min_samples`` records (labels are sets
    here, so occurrences are records); rows keep their other columns."""
    frequent = label_occurrences(labelled, labels).filter(F.col("n") > min_samples)
    kept = keep_listed(labelled, labels, frequent, "_kept")
    return kept.select(*[F.col("_kept").alias(c) if c == labels else F.col(c)
                         for c in labelled.columns])


def label_occurrences(annotations: DataFrame, labels: str = "labels") -> DataFrame:
    """(label, n): occurrences over all rows, counting repeats within a list."""
    return (each_element(annotations, labels, "label")
            .groupBy("label").agg(F.count(F.lit(1)).alias("n")))


def label_counts(annotations: DataFrame, labels: str = "labels") -> DataFrame:
    """(label, n, prevalence); prevalence = n / number of annotation rows."""
    n_rows = annotations.select(F.count(F.lit(1))).scalar()
    return (label_occurrences(annotations, labels)
            .withColumn("prevalence", F.col("n") / n_rows))


def keep_listed(df: DataFrame, labels: str, allowed: DataFrame, out: str,
                max_inline: int = MAX_INLINE_LABELS) -> DataFrame:
    """Add ``out`` = the elements of array ``labels`` found in ``allowed.label``,
    in their original order with repeats.

    ``allowed`` is usually an aggregate over the large table (its frequent
    labels). It is evaluated once, fetching at most ``max_inline + 1`` labels:
    when that proves it small, the labels become a literal set in the plan
    (a hash-set membership test per element) and the lists are filtered in
    place, with no shuffle of the rows. Beyond the bound the lists are
    exploded with positions, semi-joined to ``allowed`` (a shuffle join that
    AQE splits when a label is hot) and regrouped per row.
    """
    fetched = [r[0] for r in allowed.select("label").filter(F.col("label").isNotNull())
               .limit(max_inline + 1).collect()]
    if len(fetched) <= max_inline:
        if not fetched:
            return df.withColumn(out, F.array().cast("array<string>"))
        return df.withColumn(out, F.filter(F.col(labels), lambda x: x.isin(*fetched)))
    keyed = keyed_rows(df)
    parts = (keyed.select("_row", F.posexplode(labels).alias("_pos", "label"))
             .join(allowed.select("label"), "label", "left_semi")
             .groupBy("_row")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "label"))),
                              lambda e: e["label"]).alias(out)))
    return (keyed.join(parts, "_row", "left")
                 .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
                 .drop("_row"))


def prune_rare_labels(annotations: DataFrame, min_count: int, labels: str = "labels",
                      kept: str = "kept") -> DataFrame:
    """Keep labels occurring at least ``min_count`` times, in order with repeats;
    drop rows that keep none. Adds ``kept`` and ``n_kept``."""
    frequent = label_occurrences(annotations, labels).filter(F.col("n") >= min_count)
    out = keep_listed(annotations, labels, frequent, kept)
    return out.filter(F.size(kept) > 0).withColumn(f"n_{kept}", F.size(kept))


def build_vocab(annotations: DataFrame, labels: str = "labels") -> DataFrame:
    """Distinct labels with a 0-based index in ascending binary order."""
    distinct = each_element(annotations, labels, "label").distinct()
    return exact_rank(distinct, ["label"], "idx").select(
        "label", F.col("idx").cast("int").alias("idx"))


def top_labels(annotations: DataFrame, k: int = 10, labels: str = "labels") -> DataFrame:
    """The k most frequent labels: rank (from 1), label, n; ties by label."""
    top = label_occurrences(annotations, labels).orderBy(F.col("n").desc(), "label").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), "label")).cast("int").alias("rank"),
        "label", "n")


def vocabulary(knowledge: DataFrame, dataset: str) -> DataFrame:
    """The ordered label vocabulary of one corpus (markers excluded)."""
    return (knowledge.filter((F.col("dataset") == dataset) & ~F.col("label").isin(*MARKERS))
            .select("label", "idx", "name", "description", "seen").dropDuplicates(["label"]))


def with_vocab(df: DataFrame, knowledge: DataFrame, dataset: str,
               name: str = "_vocab") -> DataFrame:
    """Attach the ordered vocabulary of one corpus to every row as
    array<struct<idx,label,description>> (a scalar subquery evaluated once).
    The array is as wide as the multi-hot target that each row gets anyway."""
    arr = vocabulary(knowledge, dataset).select(F.array_sort(F.collect_list(
        F.struct("idx", "label", "description")))).scalar()
    return df.withColumn(name, arr)


def multi_hot(codes: Column, vocab: Column) -> Column:
    """0/1 per vocabulary entry, in vocabulary order."""
    return F.transform(vocab, lambda e: F.when(F.array_contains(codes, e["label"]), 1)
                       .otherwise(0))


def active_labels(target: Column, vocab: Column) -> Column:
    """Inverse of ``multi_hot``: the vocabulary labels whose entry is 1."""
    flagged = F.transform(vocab, lambda e, i: F.when(target[i] == 1, e["label"]))
    return F.filter(flagged, lambda x: x.isNotNull())


def background_text(codes: Column, vocab: Column) -> Column:
    """Non-null descriptions of the vocabulary labels present in ``codes``, in
    vocabulary order, joined by '. '."""
    used = F.filter(vocab, lambda e: F.array_contains(codes, e["label"])
                    & e["description"].isNotNull())
    return F.array_join(F.transform(used, lambda e: e["description"]), ". ")


def described_count(codes: Column, vocab: Column) -> Column:
    return F.size(F.filter(vocab, lambda e: F.array_contains(codes, e["label"])
                           & e["description"].isNotNull()))


def with_codes(records: DataFrame, name: str = "_codes") -> DataFrame:
    """Add the record's statement codes as an array column. Later expressions
    refer to the column, so the dictionary literal is parsed once per row and
    not once per vocabulary entry inside array lambdas."""
    return records.withColumn(name, code_keys("scp_codes"))


def multi_hot_labels(records: DataFrame, knowledge: DataFrame,
                     dataset: str = "ptbxl") -> DataFrame:
    """(ecg_id, target, active, unknown) over the ordered vocabulary."""
    codes, vocab = F.col("_codes"), F.col("_vocab")
    staged = with_vocab(with_codes(records.select("ecg_id", "scp_codes")), knowledge, dataset)
    encoded = staged.select("ecg_id", "_vocab", multi_hot(codes, vocab).alias("target"),
                            F.array_sort(F.array_except(
                                codes, F.transform(vocab, lambda e: e["label"])))
                            .alias("unknown"))
    return encoded.select("ecg_id", "target",
                          active_labels(F.col("target"), vocab).alias("active"), "unknown")


def label_background(records: DataFrame, knowledge: DataFrame,
                     dataset: str = "ptbxl") -> DataFrame:
    codes, vocab = F.col("_codes"), F.col("_vocab")
    staged = with_vocab(with_codes(records.select("ecg_id", "scp_codes")), knowledge, dataset)
    return staged.select("ecg_id", background_text(codes, vocab).alias("background"),
                         described_count(codes, vocab).alias("n_described"))


def label_reports(annotations: DataFrame, knowledge: DataFrame,
                  dataset: str = "mimic") -> DataFrame:
    """Fine-tuning text written from each non-empty label list and the
    background knowledge of its labels."""
    from ecgframe.functions.text import report_from_labels
    rows = annotations.filter(F.size("labels") > 0).select("study_id", "labels")
    staged = with_vocab(rows, knowledge, dataset)
    bg = background_text(F.col("labels"), F.col("_vocab"))
    return staged.select("study_id", report_from_labels("labels", bg).alias("text"))


def label_queries(knowledge: DataFrame) -> DataFrame:
    """Zero-shot query text: the description for unseen labels, else the name."""
    kept = knowledge.filter(~F.col("label").isin(*MARKERS))
    query = F.when((F.col("seen") == 0) & F.col("description").isNotNull(),
                   F.col("description")).otherwise(F.col("name"))
    return kept.select("dataset", "label", "idx", query.alias("query"))


def label_display_names(knowledge: DataFrame) -> DataFrame:
    """Ordered display names per corpus, markers left out; a corpus whose
    rows are all markers still has its row, with no names."""
    named = F.when(~F.col("label").isin(*MARKERS), F.struct("idx", "name"))
    names = F.transform(F.array_sort(F.collect_list(named)), lambda e: e["name"])
    return (knowledge.groupBy("dataset").agg(names.alias("names"))
                .withColumn("n", F.size("names")))


def form_rhythm_reports(records: DataFrame, statements: DataFrame) -> DataFrame:
    """(ecg_id, subset, report) for records with a form or a rhythm statement."""
    wide = rollup_wide(records.select("ecg_id", "scp_codes", "report"), statements,
                       carry=("report",))
    subsets = F.array(F.when(F.size("form") > 0, F.lit("form")),
                      F.when(F.size("rhythm") > 0, F.lit("rhythm")))
    return (each_element(wide, subsets, "subset", ("ecg_id", "report"))
            .filter(F.col("subset").isNotNull()).select("ecg_id", "subset", "report"))


def superclass_counts_by_split(records: DataFrame, statements: DataFrame,
                               test_fold: int = 10) -> DataFrame:
    """Records per (diagnostic superclass, split), test being ``test_fold``."""
    classes = task_labels(records.select("ecg_id", "scp_codes", "strat_fold"), statements,
                          "superdiagnostic", carry=("strat_fold",))
    split = F.when(F.col("strat_fold") == test_fold, "test").otherwise("train")
    return (each_element(classes.withColumn("split", split), "labels", "class", ("split",))
            .groupBy("class", "split").agg(F.count(F.lit(1)).alias("n")))


def parse_scp_codes(records: DataFrame) -> DataFrame:
    from ecgframe.functions.codes import parse_code_map
    codes = F.coalesce(parse_code_map("scp_codes"), F.create_map().cast("map<string,double>"))
    return records.select("ecg_id", codes.alias("codes"), F.size(codes).alias("n_codes"))
