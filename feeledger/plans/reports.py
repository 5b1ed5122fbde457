"""Turn routed lines into reports: their recipients, their order and their file names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    least,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from feeledger.functions.money import as_amount, subtotal
from feeledger.functions.text import fingerprint
from feeledger.operators.changes import differences
from feeledger.operators.joins import lookup, with_exists, with_group_figures
from feeledger.operators.ordering import first_by, nulls_last, number_rows
from feeledger.plans.routing import (
    AUDIENCES,
    DISTRICT,
    STAFF_LABELS,
    Snapshot,
    with_audience,
)
from feeledger.sources.scratch import materialize

RECIPIENT = ("audience", "area_code", "position_code", "branch_name", "district_name")

# Sheet columns A to H of a report.
REPORT_TEXTS = (
    "payee_name",
    "payee_kana",
    "facility_name",
    "facility_kana",
    "department",
    "category",
)
REPORT_NUMBERS = ("payment_count", "total_amount")
REPORT_COLUMNS = (*REPORT_TEXTS, *REPORT_NUMBERS)

# Codes decide the order of a report; the other columns only make it the same in every run.
LINE_ORDER = (
    "payee_code",
    "facility_code",
    "position_code",
    "category",
    "payee_name",
    "payee_kana",
    "facility_name",
    "facility_kana",
    *STAFF_LABELS,
)

# Characters that common file systems refuse in a name, and the longest name that they take.
_UNFIT_CHARACTERS = r'[\\/:*?"<>|\p{Cntrl}]'
_MOST_NAME_BYTES = 255

# A substitute name is a stem of up to 200 bytes, a tilde and 32 digits of the recipient's hash.
_STEM_LENGTH = 50
_SUBSTITUTE_ENDING = r"~[0-9a-f]{32}\.xlsx\z"


def with_recipient(routed: DataFrame) -> DataFrame:
    """Add the ``recipient`` of each line, as a struct: a district, or a representative's post."""
    is_district = col("audience") == DISTRICT
    recipient = struct(
        "audience",
        "area_code",
        when(~is_district, col("position_code")).alias("position_code"),
        when(is_district, col("branch_name")).alias("branch_name"),
        when(is_district, col("district_name")).alias("district_name"),
    )
    return routed.withColumn("recipient", recipient)


def numbered_lines(routed: DataFrame) -> DataFrame:
    """Add the ``recipient`` and the ``line_no`` that each line has in that recipient's report."""
    return number_rows(
        with_recipient(routed), ["recipient"], nulls_last(*LINE_ORDER), "line_no"
    )


def manifest(summary: DataFrame, snapshot: Snapshot) -> DataFrame:
    """One row per ``recipient``: its file's name, its ``n_lines`` and a ``digest`` of them.

    ``base_name`` is made of the labels on the first line. Labels do not identify a recipient, so
    a name that is shared, or unfit for a file, gives way to a substitute that is unique and stable.
    """
    reports = materialize(_outlines(summary, snapshot).drop("amount"))
    named = with_group_figures(
        reports, ["base_name"], (count("*") > 1).alias("name_shared")
    )
    return named.withColumn("file_name", _file_name())


def lines_of(
    summary: DataFrame, snapshot: Snapshot, recipients: DataFrame
) -> DataFrame:
    """The report lines of each ``recipient`` in a table, with that table's other columns.

    Recipients are attached on the staff's side, so the lines themselves are joined only once.
    """
    readers = snapshot.coverage().withColumn("audience", explode(lit(list(AUDIENCES))))
    chosen = lookup(with_recipient(readers), recipients, ["recipient"], "inner")
    return lookup(
        with_audience(summary), chosen, ["facility_code", "audience"], "inner"
    )


def report_changes(
    before: DataFrame,
    after: DataFrame,
    snapshot: Snapshot,
    earlier: Snapshot | None = None,
) -> DataFrame:
    """Per recipient, whether the report is 'new', 'withdrawn', 'unchanged' or to be 'reissued'.

    Only what the recipient would see counts: the cells of each line, and their order. Outlines
    decide nearly every report; only those that changed yet kept their totals are put in order.
    ``earlier`` is the snapshot by which ``before`` was routed, if that was another one.
    """
    editions = ((before, earlier or snapshot), (after, snapshot))
    old, new = (
        _outlines(*edition).withColumns(
            {"lines": col("n_lines"), "amount": as_amount("amount")}
        )
        for edition in editions
    )
    paired = materialize(
        differences(old, new, ["recipient"], ["lines", "amount", "digest"])
    )
    change = col("change_type")
    same_totals = expr("old_lines = new_lines AND old_amount = new_amount")
    doubtful = paired.filter((change == "changed") & same_totals).select("recipient")
    alike = _looking_alike(*(lines_of(*edition, doubtful) for edition in editions))
    outcome = (
        when(change == "added", "new")
        .when(change == "removed", "withdrawn")
        .when((change == "unchanged") | col("looks_alike"), "unchanged")
        .otherwise("reissued")
    )
    figures = ["old_lines", "new_lines", "old_amount", "new_amount"]
    return (
        with_exists(paired, alike, ["recipient"], "looks_alike")
        .select("recipient", outcome.alias("outcome"), *figures)
        .fillna(0, figures)
        .withColumn("written", col("outcome").isin("new", "reissued"))
    )


def _outlines(summary: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Each report's name, size, total and digest.

    A facility's lines for one audience all go the same ways, so they are routed as one bundle.
    """
    bundles = (
        with_audience(summary)
        .groupBy("facility_code", "audience")
        .agg(
            F.min("payee_code").alias("payee_code"),
            count("*").alias("n_lines"),
            subtotal("total_amount").alias("amount"),
            _digest(["payee_code", *REPORT_COLUMNS]).alias("digest"),
        )
    )
    bundle_order = ("payee_code", "facility_code", "position_code", *STAFF_LABELS)
    return (
        with_recipient(bundles.join(snapshot.coverage(), "facility_code"))
        .groupBy("recipient")
        .agg(
            first_by(_base_name(), *bundle_order).alias("base_name"),
            F.sum("n_lines").alias("n_lines"),
            subtotal("amount").alias("amount"),
            _digest(["digest", *bundle_order]).alias("digest"),
        )
    )


def _looking_alike(before: DataFrame, after: DataFrame) -> DataFrame:
    """The recipients whose two reports show the same cells on every line, so all hashes cancel."""
    lines = before.withColumn("is_new", lit(False)).unionByName(
        after.withColumn("is_new", lit(True))
    )
    return (
        number_rows(lines, ["recipient", "is_new"], nulls_last(*LINE_ORDER), "line_no")
        .groupBy("recipient")
        .agg(bit_xor(fingerprint(["line_no", *REPORT_COLUMNS])).alias("remainder"))
        .filter(col("remainder") == 0)
    )


def _digest(columns: Sequence[str]) -> Column:
    """Aggregate: a checksum of the rows that is independent of their physical order."""
    return subtotal(fingerprint(columns))


def _base_name() -> Column:
    employee, *units = (coalesce(label, lit("")) for label in STAFF_LABELS)
    stem = concat_ws("-", *units, when(col("audience") != DISTRICT, employee))
    return concat(replace(stem, lit(" "), lit("_")), lit(".xlsx"))


def _file_name() -> Column:
    name = col("base_name")
    unfit = name.rlike(f"{_UNFIT_CHARACTERS}|{_SUBSTITUTE_ENDING}") | (
        octet_length(name) > _MOST_NAME_BYTES
    )
    stem = left(name, least(length(name) - len(".xlsx"), lit(_STEM_LENGTH)))
    substitute = format_string(
        "%s~%s.xlsx",
        regexp_replace(stem, _UNFIT_CHARACTERS, "_"),
        md5(to_json("recipient")),
    )
    return when(col("name_shared") | unfit, substitute).otherwise(name)
