"""Declared schemas of the input tables and a reader that never infers.

Every table is read with its declared schema, so a stored file whose column
types differ fails the read instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
_TS, _BIN = T.TimestampNTZType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STAFF = _schema(("id", _L), ("name", _S), ("position", _S), ("department", _S),
                ("salary", _D), ("hire_date", _S))
STAFF_FORMS = _schema(("submission_id", _L), ("submitted_at", _TS), ("name", _S),
                      ("position", _S), ("department", _S), ("salary", _S), ("hire_date", _S))
STAFF_REMOVALS = _schema(("removal_id", _L), ("requested_at", _TS), ("staff_id", _L))
CURRENCY_REF = _schema(("code", _S), ("name", _S), ("is_base", _B), ("minor_units", _I))
RATE_FEED = _schema(("fetch_id", _L), ("fetched_at", _TS), ("http_status", _I), ("payload", _S))
AMOUNT_EDITS = _schema(("request_id", _L), ("session_id", _L), ("ts", _TS),
                       ("currency", _S), ("amount_text", _S))
FORM_STATES = _schema(("form_id", _L), ("session_id", _L), ("captured_at", _TS),
                      ("usd_text", _S), ("eur_text", _S), ("rub_text", _S))
CANVAS_SAVES = _schema(("save_id", _L), ("canvas_id", _L), ("ts", _TS), ("kind", _S),
                       ("content", _BIN), ("width", _I), ("height", _I))
JSON_FILES = _schema(("file_id", _L), ("path", _S), ("modified_at", _TS), ("body", _S))

SCHEMAS: dict[str, T.StructType] = {
    "staff": STAFF,
    "staff_forms": STAFF_FORMS,
    "staff_removals": STAFF_REMOVALS,
    "currency_ref": CURRENCY_REF,
    "rate_feed": RATE_FEED,
    "amount_edits": AMOUNT_EDITS,
    "form_states": FORM_STATES,
    "canvas_saves": CANVAS_SAVES,
    "json_files": JSON_FILES,
}

# Tables whose rows may be re-delivered as exact copies, with the key that
# identifies a copy.  Copies are identical in every column, so dropping exact
# duplicate rows keeps one row per key; it runs as a hash aggregate with
# map-side combining, where keeping "any row per key" would need a sort.
COPY_KEYS = {
    "staff_forms": "submission_id",
    "rate_feed": "fetch_id",
    "amount_edits": "request_id",
    "canvas_saves": "save_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the stored Parquet schema (read from a file's footer) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [f"{f.name}: declared {f.dataType.simpleString()}, stored "
                f"{stored[f.name].simpleString() if f.name in stored else 'nothing'}"
                for f in declared.fields if stored.get(f.name) != f.dataType]
    if problems:
        raise SchemaMismatch(f"{path} does not match its declared schema: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one input table from folder ``root`` with its declared schema.

    With ``verify`` the stored schema is checked first, so a file with a
    missing or retyped column fails the read instead of yielding NULLs.
    """
    path = table_path(root, name)
    if verify:
        check_stored_schema(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and keep one row per key where re-delivered copies can occur."""
    df = read_table(spark, root, name)
    return df.distinct() if name in COPY_KEYS else df


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
