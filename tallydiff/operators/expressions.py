"""Apply user-supplied derived column and filter expressions.

Both are evaluated as Spark SQL, so they can use any of its functions and must come from a source
that is trusted to run SQL. For formulas supplied as data, see ``operators.requests``.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallydiff.functions.columns import named
from tallydiff.functions.metrics import parse_whole_number


def apply_formula(rows: DataFrame, formula: str, numeric: bool = True) -> DataFrame:
    """Add or replace the column that ``name=expression`` defines, as in ``z=dau+base_dau``.

    With ``numeric``, the expression sees each text column as a whole number, null where it is not
    one. The columns themselves stay as they are.
    """
    match = re.fullmatch(r"\s*(\w+)\s*=\s*(\S.*)", formula, re.DOTALL)
    if not match:
        raise ValueError(f"A formula has the form name=expression, not {formula!r}")
    name, expression = match.groups()
    evaluated = _with_result(rows, expression, numeric)
    return evaluated.withColumn(name, F.col("_result")).drop("_result")


def apply_where(rows: DataFrame, where_text: str, numeric: bool = False) -> DataFrame:
    """Filter rows with a ``where <condition>`` clause.

    String columns are compared as strings or, with ``numeric``, as whole numbers.
    """
    match = re.fullmatch(r"\s*where\b\s*(\S.*)", where_text, re.DOTALL | re.IGNORECASE)
    if not match:
        raise ValueError(f"A filter has the form 'where condition', not {where_text!r}")
    return _with_result(rows, match.group(1), numeric).where("_result").drop("_result")


def _with_result(rows: DataFrame, expression: str, numeric: bool) -> DataFrame:
    result = F.expr(expression).alias("_result")
    if not numeric:
        return rows.select("*", result)
    # Catalyst prunes the conversions that the expression does not use.
    operands = [
        (
            parse_whole_number(named(field.name)).alias(field.name)
            if isinstance(field.dataType, StringType)
            else named(field.name)
        )
        for field in rows.schema
    ]
    return rows.select(F.struct("*").alias("_row"), *operands).select("_row.*", result)
