"""Validate and evaluate the formula and filter stored in each comparison request.

A formula is ``name=x+y`` with ``+``, ``-`` or ``*``, and a filter is ``where a=b`` with ``=``,
``<`` or ``>``; either may be null. Operands reference the request's columns or the corresponding
prefixed base columns and are parsed as whole numbers. A filter may also reference the formula,
which takes precedence over a column of the same name.

Expressions are never executed as SQL. One query plan handles all requests by looking up operands
in each row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import with_column_evaluated_once
from tallydiff.functions.metrics import BASE_PREFIX, base_name, parse_whole_number

_FORMULA_PATTERN = r"\A *(\w+) *= *(\w+) *([-+*]) *(\w+) *\z"
_FILTER_PATTERN = r"\Awhere +(\w+) *([=<>]) *(\w+) *\z"


def validate_expressions(requests: DataFrame) -> DataFrame:
    """Validate each request's ``formula`` and ``where_text`` against its ``columns``.

    Adds the parsed formula as ``derive``, the parsed filter as ``keep``, and ``problem``, which is
    ``bad_formula``, ``bad_filter`` or null.
    """
    formula = _parts("formula", _FORMULA_PATTERN, "name", "left", "sign", "right")
    condition = _parts("where_text", _FILTER_PATTERN, "left", "sign", "right")
    columns = F.concat("columns", F.transform("columns", base_name))
    is_valid_formula = _is_valid_expression("formula", "derive", columns)
    is_valid_filter = _is_valid_expression(
        "where_text", "keep", F.array_append(columns, F.col("derive.name"))
    )
    error_code = F.when(~is_valid_formula, "bad_formula").when(
        ~is_valid_filter, "bad_filter"
    )
    for name, value in {
        "derive": formula,
        "keep": condition,
        "problem": error_code,
    }.items():
        requests = with_column_evaluated_once(requests, name, value)
    return requests


def evaluate_expressions(pairs: DataFrame) -> DataFrame:
    """Return the record pairs that pass their filter, with the formula's ``result``.

    ``pairs`` must have the columns from :func:`validate_expressions`, and both records as maps in
    ``current.fields`` and ``base.fields``.
    """
    evaluated = with_column_evaluated_once(pairs, "result", _formula_value())
    return evaluated.where(F.isnull("keep") | _filter_value())


def _parts(text_col: str, pattern: str, *group_names: str) -> Column:
    groups = (
        F.regexp_extract(text_col, pattern, i).alias(name)
        for i, name in enumerate(group_names, 1)
    )
    return F.when(F.col(text_col).rlike(pattern), F.struct(*groups))


def _is_valid_expression(text_col: str, parsed_col: str, known_names: Column) -> Column:
    unknown_names = F.array_except(
        F.array(f"{parsed_col}.left", f"{parsed_col}.right"), known_names
    )
    return F.isnull(text_col) | (F.isnotnull(parsed_col) & (F.size(unknown_names) == 0))


def _formula_value() -> Column:
    left = _column_value(F.col("derive.left"))
    right = _column_value(F.col("derive.right"))
    op = F.col("derive.sign")
    return (
        F.when(op == "+", left + right)
        .when(op == "-", left - right)
        .when(op == "*", left * right)
    )


def _filter_value() -> Column:
    left, right = (
        F.when(name == F.col("derive.name"), F.col("result")).otherwise(
            _column_value(name)
        )
        for name in (F.col("keep.left"), F.col("keep.right"))
    )
    op = F.col("keep.sign")
    return F.signum(left - right) == F.when(op == "<", -1).when(op == "=", 0).when(
        op == ">", 1
    )


def _column_value(name: Column) -> Column:
    """Look up a current or prefixed base column by name and parse it as a whole number."""
    unprefixed = F.substr(name, F.lit(len(BASE_PREFIX) + 1))
    raw_value = F.when(F.array_contains("columns", name), F.col("current.fields")[name])
    return parse_whole_number(raw_value.otherwise(F.col("base.fields")[unprefixed]))
