"""Small tables from literal values, built inside the JVM.

``spark.createDataFrame(list)`` ships pickled rows through Python workers, and
building a column expression per value costs a gateway call each. For
report-sized tables (a row per date, per column or per bucket) one SQL
``inline(array(named_struct(…)))`` expression gives the same table as a plain
Spark plan, parsed in a single call.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string


def _schema(schema: StructType | str) -> StructType:
    parsed = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not isinstance(parsed, StructType):
        raise TypeError(f"expected a struct schema, got {parsed}")
    return parsed


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value: object) -> str:
    """A Spark SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if -(2**63) <= value < 2**63 else f"{value}BD"
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(value):
            return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
        return repr(value) + "D"
    if isinstance(value, decimal.Decimal):
        return f"{value}BD"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            return f"TIMESTAMP {_quote(value.isoformat(sep=' '))}"
        return f"TIMESTAMP_NTZ {_quote(value.isoformat(sep=' '))}"
    if isinstance(value, dt.date):
        return f"DATE {_quote(value.isoformat())}"
    if isinstance(value, str):
        return _quote(value)
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(sql_literal(v) for v in value) + ")"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literal_table(spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str) -> DataFrame:
    """A one-partition DataFrame holding ``rows`` with the given schema."""
    st = _schema(schema)
    base = spark.range(0, 1 if rows else 0, numPartitions=1)
    if not rows:
        return base.selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in st.fields])
    structs = []
    for row in rows:
        fields = ", ".join(
            f"{_quote(f.name)}, CAST({sql_literal(v)} AS {f.dataType.simpleString()})" for v, f in zip(row, st.fields)
        )
        structs.append(f"named_struct({fields})")
    return base.selectExpr(f"inline(array({', '.join(structs)}))")
