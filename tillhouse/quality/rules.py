"""Table-driven data quality rules that analysts can change without a release."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType

from tillhouse.functions.money import or_zero, safe_divide
from tillhouse.functions.sales import with_finite_amount
from tillhouse.quality.checks import find_duplicate_values
from tillhouse.schemas import SALE_SCHEMA, SALE_COLUMNS
from tillhouse.sources.tables import create_local_dataframe

TEXT_COLUMNS = tuple(
    field.name for field in SALE_SCHEMA if field.dataType == StringType()
)
NUMBER_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in TEXT_COLUMNS)

_COLUMNS_BY_RULE_TYPE = {
    "not_null": SALE_COLUMNS,
    "unique": SALE_COLUMNS,
    "between": NUMBER_COLUMNS,
    "in_set": TEXT_COLUMNS,
}

# Each rule adds two counts; a wider aggregation would disable whole-stage code generation.
_RULES_PER_SCAN = 48


def evaluate_rules(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule with its counts and a ``status`` of ``pass``, ``fail`` or ``invalid``.

    A rule passes if the fraction of checked rows that satisfy it is at least ``mostly`` (default 1.0).
    A rule with an unknown type or an unsupported column is marked invalid and does not prevent the
    other rules from running.
    """
    checked_count = col("checked_count")
    unexpected_count = col("unexpected_count")
    threshold = coalesce(nanvl("mostly", lit(1.0)), lit(1.0))
    status = (
        when(checked_count.isNull(), "invalid")
        .when(
            (checked_count == 0)
            | (
                safe_divide(checked_count - unexpected_count, checked_count)
                >= threshold
            ),
            "pass",
        )
        .otherwise("fail")
    )
    results = rules.select("rule_id", "mostly").join(
        compute_rule_counts(bronze, rules), "rule_id", "left"
    )
    return results.select(
        "rule_id", checked_count, unexpected_count, status.alias("status")
    )


def compute_rule_counts(
    bronze: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``checked_count`` and ``unexpected_count`` for each valid rule, per ``by`` group.

    Rules are compiled to column expressions and evaluated up to ``_RULES_PER_SCAN`` per scan. Uniqueness
    needs one shuffle per column, regardless of how many rules check that column.
    """
    df = with_finite_amount(bronze)
    valid_rules = (
        rule
        for rule in rules.toLocalIterator()
        if rule.column_name in _COLUMNS_BY_RULE_TYPE.get(rule.rule_type, ())
    )
    partial_counts, uniqueness_rules = [], {}
    for rule_group in batched(valid_rules, _RULES_PER_SCAN):
        partial_counts.append(
            _count(df, by, [_row_level_counts(rule) for rule in rule_group])
        )
        for rule in rule_group:
            if rule.rule_type == "unique":
                uniqueness_rules.setdefault(rule.column_name, []).append(rule)
    for column, rule_group in uniqueness_rules.items():
        duplicate_count_exprs = [
            _build_result_struct(rule, lit(0), or_zero(F.sum("count")))
            for rule in rule_group
        ]
        partial_counts.append(
            _count(find_duplicate_values(df, column, by), by, duplicate_count_exprs)
        )

    schema = (
        df.select(*by)
        .schema.add("rule_id", "long")
        .add("checked_count", "long")
        .add("unexpected_count", "long")
    )
    return (
        reduce(
            DataFrame.unionByName,
            partial_counts,
            create_local_dataframe(df.sparkSession, [], schema),
        )
        .groupBy(*by, "rule_id")
        .agg(
            F.sum("checked_count").alias("checked_count"),
            F.sum("unexpected_count").alias("unexpected_count"),
        )
    )


def _count(
    df: DataFrame, by: Sequence[str], result_structs: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(array(*result_structs).alias("results"))
        .select(*by, inline("results"))
    )


def _build_result_struct(
    rule: Row, checked_count: Column, unexpected_count: Column
) -> Column:
    return struct(
        lit(rule.rule_id).cast("long").alias("rule_id"),
        checked_count.cast("long").alias("checked_count"),
        unexpected_count.cast("long").alias("unexpected_count"),
    )


def _row_level_counts(rule: Row) -> Column:
    """Build the aggregate expression for a rule's row-level counts. Duplicates are counted separately."""
    value = col(rule.column_name)
    match rule.rule_type:
        case "not_null":
            return _build_result_struct(rule, count("*"), count_if(value.isNull()))
        case "between":
            return _build_result_struct(
                rule, count(value), count_if(_is_out_of_bounds(rule))
            )
        case "in_set":
            allowed_values = [text for text in rule.value_set or () if text is not None]
            return _build_result_struct(
                rule,
                count(value),
                count_if(value.isNotNull() & ~value.isin(allowed_values)),
            )
        case _:
            return _build_result_struct(rule, count(value), lit(0))


def _is_out_of_bounds(rule: Row) -> Column:
    value = col(rule.column_name)
    out_of_bounds = lit(False)
    lower_bound = _coerce_bound(rule.column_name, rule.min_value)
    upper_bound = _coerce_bound(rule.column_name, rule.max_value)
    if lower_bound is not None:
        out_of_bounds |= (
            value <= lower_bound if rule.strict_min else value < lower_bound
        )
    if upper_bound is not None:
        out_of_bounds |= value > upper_bound
    return out_of_bounds


def _coerce_bound(column: str, bound: float | None) -> float | int | None:
    """Return the bound, or None if unbounded. Ids are compared as integers because doubles lose precision on large ids."""
    if bound is None or math.isnan(bound):
        return None
    is_long = (
        SALE_SCHEMA[column].dataType == LongType()
        and bound.is_integer()
        and abs(bound) < 2**63
    )
    return int(bound) if is_long else bound
