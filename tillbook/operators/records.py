"""Parse raw text records into typed staging rows and validate them.

A text record has the columns ``year_text``, ``month_text``, ``code_text``, ``label_text`` and
``sales_text``. Any other columns, such as the source file and line number, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillbook.functions.amounts import amount, is_number, is_oversized
from tillbook.functions.evaluation import pushdown_barrier
from tillbook.functions.months import month_name, month_number, month_start, strict_year
from tillbook.functions.ratios import percent
from tillbook.functions.rules import RuleSet
from tillbook.functions.text import (
    is_missing,
    non_blank,
    null_if_missing,
    title_case,
    trimmed,
)
from tillbook.operators.constraints import release_verdicts
from tillbook.schema import AREA, CODE, DATE, LABEL, MAX_CODE_LENGTH, MAX_LABEL_LENGTH

# Maps each validation rule to the raw field it checks.
RULE_FIELDS = {
    "bad_year": "year_text",
    "missing_month": "month_text",
    "bad_month": "month_text",
    "blank_label": "label_text",
    "long_label": "label_text",
    "long_code": "code_text",
    "oversized_sales": "sales_text",
}
# Error codes in priority order, mapped to their count columns. Once years, months and labels parse,
# a record can only be invalid because of an oversized field.
_RULE_ERROR_CODES = {
    "bad_year": "bad_year",
    "bad_month": "bad_month",
    "blank_label": "blank_label",
    "missing_month": "missing_month",
    "duplicates": "duplicate_key",
    "too_large": "faulty_rows",
    "clash": "folded_key",
}


def _is_bad_month() -> Column:
    return ~is_missing(col("month_text")) & col("month").isNull()


def _build_rules() -> RuleSet:
    return RuleSet(
        bad_year=col("year").isNull(),
        missing_month=is_missing(col("month_text")),
        bad_month=_is_bad_month(),
        blank_label=col(LABEL).isNull(),
        long_label=length(LABEL) > MAX_LABEL_LENGTH,
        long_code=length(CODE) > MAX_CODE_LENGTH,
        oversized_sales=is_oversized(col("sales_text"), col("sales")),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add the typed staging columns, with null for any field that cannot be parsed.

    Years and months are parsed strictly. Sales are parsed leniently, because publishers use markers such
    as ``(S)`` for suppressed values. Codes are identifiers and are preserved verbatim.
    """
    parsed_columns = pushdown_barrier(
        strict_year(col("year_text")).alias("year"),
        month_number(col("month_text")).alias("month"),
        null_if_missing(col("code_text")).alias(CODE),
        non_blank(col("label_text")).alias(LABEL),
        amount(col("sales_text")).alias("sales"),
    )
    date_columns = {
        DATE: month_start("year", "month"),
        "month_name": month_name(col("month")),
    }
    return records.select("*", parsed_columns).withColumns(date_columns)


def get_valid_rows(records: DataFrame) -> DataFrame:
    """Return the parsed records that pass all validation rules. Duplicate keys are kept."""
    return parse_records(records).where(~_build_rules().any_broken())


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with the failed rule names in ``broken_rules``."""
    rules = _build_rules()
    invalid_records = parse_records(records).where(rules.any_broken())
    return invalid_records.select(
        *records.columns, rules.broken_names().alias("broken_rules")
    )


def explode_rule_violations(invalid_records: DataFrame) -> DataFrame:
    """Return one row per invalid record and failed rule, adding ``rule_name`` and the offending ``raw_value``."""
    raw_values = [
        when(col("rule_name") == rule, col(field))
        for rule, field in RULE_FIELDS.items()
    ]
    violations = invalid_records.withColumn("rule_name", explode("broken_rules"))
    return violations.withColumn("raw_value", coalesce(*raw_values)).drop(
        "broken_rules"
    )


def invalid_months(
    invalid_records: DataFrame, release_keys: Sequence[str]
) -> DataFrame:
    """Return each release's distinct unparseable month values with their record counts."""
    return (
        invalid_records.where(array_contains("broken_rules", "bad_month"))
        .groupBy(*release_keys, "month_text")
        .agg(count("*").alias("records"))
    )


def validate_releases(
    parsed_records: DataFrame, release_keys: Sequence[str]
) -> DataFrame:
    """Validate ``parse_records`` output, returning ``input_rows`` and any rejection ``reason`` per release.

    As feedback for the sender, ``fault`` is the highest-priority error and ``offenders`` its record count; for
    duplicate keys, only the extra rows count. For invalid months, ``offending_values`` lists the values.
    """
    errors = [
        struct(lit(code).alias("fault"), col(count_col).alias("offenders"))
        for code, count_col in _RULE_ERROR_CODES.items()
    ]
    first_error = get(F.filter(array(*errors), lambda error: error["offenders"] > 0), 0)
    results = release_verdicts(
        parsed_records, release_keys, _build_rules(), first_error.alias("first")
    )
    month_texts = array_join(
        sort_array(collect_set(title_case(trimmed(col("month_text"))))), "|"
    )
    invalid_months = (
        parsed_records.where(_is_bad_month())
        .groupBy(*release_keys)
        .agg(month_texts.alias("months"))
    )
    offending_values = when(col("first.fault") == "bad_month", col("months")).alias(
        "offending_values"
    )
    return results.join(invalid_months, list(release_keys), "left").select(
        *release_keys, "input_rows", "reason", "first.*", offending_values
    )


def duplicate_keys(valid_rows: DataFrame, release_keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys among each release's valid rows, with their line range and whether sales conflict."""
    row_count = count("*")
    non_null_count = count("sales")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < row_count) | (F.min("sales") != F.max("sales"))
    )
    return (
        valid_rows.groupBy(*release_keys, DATE, CODE, LABEL)
        .agg(
            (row_count - 1).alias("surplus_rows"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            has_conflict.alias("conflicting"),
        )
        .where(col("surplus_rows") > 0)
    )


def profile_unparsed_sales(records: DataFrame) -> DataFrame:
    """Profile the sales text patterns that silently parse to null, masking each run of digits as ``9``."""
    sales_text = col("sales_text")
    total_count = records.agg(count("*")).scalar()
    return (
        records.where(~is_missing(sales_text) & ~is_number(sales_text))
        .groupBy(regexp_replace(trimmed(sales_text), "[0-9]+", "9").alias("shape"))
        .agg(
            count("*").alias("records"),
            count_distinct("batch_id").alias("batches"),
            count_distinct(AREA).alias("areas"),
            F.min(sales_text).alias("example"),
        )
        .withColumn("share_pct", percent("records", total_count))
    )
