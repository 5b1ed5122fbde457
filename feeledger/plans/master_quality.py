"""Data quality checks for the master tables and the payment codes that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    lit,
    when,
)

from feeledger.errors import DuplicateCodeError
from feeledger.functions.money import cast_to_amount, sum_as_decimal
from feeledger.functions.months import to_utc_date
from feeledger.functions.text import empty_to_null, extract_char_ngrams, remove_spaces
from feeledger.operators.components import with_component
from feeledger.operators.joins import lookup, with_exists, with_group_aggregates
from feeledger.operators.keys import Expect, first_per_key
from feeledger.operators.similarity import find_jaccard_pairs
from feeledger.plans.masters import PAYEE, Entity, Masters, union_entities, is_active
from feeledger.sources.scratch import materialize


def find_duplicate_codes(masters: Masters) -> DataFrame:
    """Return codes that appear in more than one active row of a master table."""

    def find_entity_duplicates(entity: Entity) -> DataFrame:
        return (
            masters.coded(entity)
            .groupBy(col(entity.own("code")).alias("code"))
            .agg(
                count("*").alias("n_rows"),
                count_distinct(entity.master("id")).alias("n_ids"),
                count_distinct(entity.master("name")).alias("n_names"),
            )
            .filter(col("n_rows") > 1)
        )

    return union_entities(find_entity_duplicates)


def reject_duplicate_codes(masters: Masters) -> None:
    """Raise :class:`DuplicateCodeError` with an example if any code would cause join fan-out."""
    if (
        duplicate := find_duplicate_codes(masters)
        .select("entity", "code", "n_rows")
        .first()
    ):
        raise DuplicateCodeError(
            f"The {duplicate.entity} code {duplicate.code!r} stands on {duplicate.n_rows} active rows"
        )


def compute_duplicate_code_exposure(
    payments: DataFrame, masters: Masters, *, strict: bool = False
) -> DataFrame:
    """Return each duplicate code's payment count and the amount that join fan-out would add."""
    if strict:
        reject_duplicate_codes(masters)
    usage = union_entities(lambda entity: _code_usage(payments, entity))
    exposure = find_duplicate_codes(masters).join(usage, ["entity", "code"], "left")
    extra_amount = cast_to_amount(col("amount") * (col("n_rows") - 1))
    return (
        exposure.fillna({"n_payments": 0})
        .withColumn("extra_amount", extra_amount)
        .drop("amount")
    )


def check_code_status(
    payments: DataFrame, masters: Masters, territory: DataFrame, yearmon: str
) -> DataFrame:
    """Flag whether each code used in payments exists in its master table and is active.

    Facility codes are also checked for territory coverage in ``yearmon``.
    """
    covered_codes = territory.filter(col("yearmon") == yearmon).selectExpr(
        "facility_code AS code"
    )

    def check_entity_codes(entity: Entity) -> DataFrame:
        master_codes = (
            masters.records(entity)
            .groupBy(col(entity.own("code")).alias("code"))
            .agg(lit(True).alias("is_listed"), bool_or(is_active()).alias("is_active"))
        )
        codes = (
            _code_usage(payments, entity)
            .drop("amount")
            .join(master_codes, "code", "left")
        )
        codes = codes.fillna(False, ["is_listed", "is_active"])
        if entity == PAYEE:
            return codes.withColumn("is_covered", lit(None).cast("boolean"))
        return with_exists(codes, covered_codes, ["code"], "is_covered")

    return union_entities(check_entity_codes)


def find_payments_to_deleted_codes(payments: DataFrame, masters: Masters) -> DataFrame:
    """Return payments whose code has only deleted rows, and whether it was valid at submission.

    Linking excludes any row that has a deletion date, even for payments that predate it.
    """
    day = date_format(
        to_utc_date(coalesce("submitted_at", "received_at")), "yyyyMMdd"
    ).cast("int")

    def find_orphaned_payments(entity: Entity) -> DataFrame:
        code = col(entity.own("code")).alias("code")
        deleted_codes = (
            masters.records(entity)
            .groupBy(code)
            .agg(
                bool_or(is_active()).alias("is_active"),
                F.max("deleted_on").alias("deleted_on"),
            )
            .filter(~col("is_active"))
        )
        payment_rows = payments.select("row_id", code, "amount", day.alias("day"))
        return lookup(payment_rows, deleted_codes, ["code"], "inner")

    was_valid = (col("day") < col("deleted_on")).alias("valid_when_submitted")
    orphaned_payments = union_entities(find_orphaned_payments)
    return orphaned_payments.select(
        "row_id", "entity", "code", "amount", "deleted_on", was_valid
    )


def lookup_payee_rows_by_code(
    payments: DataFrame, payee_master: DataFrame, expect: Expect = Expect.ANY_NUMBER
) -> DataFrame:
    """Return the first master row for each payee code in the payments, including deleted rows."""
    codes = payments.select("payee_code").dropna().distinct()
    payees = payee_master.select(
        col("code").alias("payee_code"),
        empty_to_null("payee_id").alias("first_id"),
        empty_to_null("name").alias("first_name"),
        col("deleted_on").alias("first_deleted_on"),
    )
    n_rows = col("n_rows")
    return first_per_key(
        codes, payees, ["payee_code"], payees.columns[1:], expect
    ).select(
        "payee_code",
        "n_rows",
        when(n_rows == 0, "none")
        .when(n_rows == 1, "one")
        .otherwise("many")
        .alias("cardinality"),
        "first.*",
        when(n_rows == 1, col("first.first_name")).alias("single_name"),
    )


def cluster_payees(payee_master: DataFrame) -> DataFrame:
    """Cluster payee IDs into connected components by shared code, or shared name and kana."""
    payees = payee_master.filter(col("payee_id") != "")
    payee_ids = payees.groupBy("payee_id").agg(bool_or(is_active()).alias("is_active"))
    # Normalized names contain no spaces, so a space is a safe delimiter between name and kana.
    by_code = concat(lit("code "), empty_to_null("code"))
    by_name = concat(
        lit("name "), remove_spaces("name"), lit(" "), remove_spaces("kana")
    )
    edges = payees.select(
        "payee_id", explode(array(by_code, by_name)).alias("link")
    ).dropna()
    return with_group_aggregates(
        materialize(with_component(payee_ids, edges, "payee_id", "link")),
        ["component"],
        F.min("payee_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if("is_active").alias("n_active"),
    ).drop("component", "is_active")


def find_similar_facility_names(
    facility_master: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Find all pairs of similar active facility names by Jaccard index of character bigrams."""
    names = facility_master.filter(is_active()).select("name").distinct()
    name_bigrams = names.withColumn(
        "pairs", extract_char_ngrams(remove_spaces("name"), 2)
    )
    return find_jaccard_pairs(name_bigrams, "name", "pairs", threshold)


def _code_usage(payments: DataFrame, entity: Entity) -> DataFrame:
    code = col(entity.own("code"))
    return (
        payments.filter(code.isNotNull())
        .groupBy(code.alias("code"))
        .agg(count("*").alias("n_payments"), sum_as_decimal("amount").alias("amount"))
    )
