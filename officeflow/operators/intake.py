"""Register writes: bootstrap, submission validation, id assignment and removals.

The register is Parquet, which has no identity column and no in-place delete.  So a
register is a folder with a ledger of writes (``officeflow.sources.ledger``) that batch
intake, streaming intake and removals extend at the same time.  An entry reserves ids
after the largest one ever given out, adds a folder of rows, or removes ids.

A writer leaves out the submissions that others have handled, and looks again if one of
them got in first, so no submission is added twice.  Ids are reserved before rows are
written: a failure can leave a gap but never a repeated id, and ids of removed rows are
not issued again.  A writer that starts again under its name finds its own entries.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from officeflow import config
from officeflow.functions.numbers import with_amount
from officeflow.functions.ordering import number_rows
from officeflow.functions.text import strip_ws
from officeflow.operators.register import STAFF_COLUMNS
from officeflow.sources import ledger, tables

FORM_FIELDS = ("name", "position", "department", "salary", "hire_date")


# ---------------------------------------------------------------- register store

REGISTER_ROWS = T.StructType([*tables.STAFF.fields, T.StructField("submission_id", T.LongType()),
                              T.StructField("submitted_at", T.TimestampNTZType())])


def ledger_path(register: str) -> str:
    return f"{register.rstrip('/')}/ledger"


def writes(spark: SparkSession, register: str) -> list[dict]:
    """What was written to the register so far, with the rows each write added or removed."""
    return ledger.entries(spark, ledger_path(register))


def _fresh(register: str, kind: str, writer: str) -> str:
    return f"{register.rstrip('/')}/{kind}/{writer}-{uuid.uuid4().hex[:12]}"


def _read(spark: SparkSession, folders: list[str | None], schema: str | T.StructType) -> DataFrame:
    found = [f for f in folders if f]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def rows_of(spark: SparkSession, held: list[dict]) -> DataFrame:
    """The rows that a list of writes leaves."""
    rows = _read(spark, [e["folder"] for e in held if e["action"] == "rows"], REGISTER_ROWS)
    removed = [e["folder"] for e in held if e["action"] == "removal"]
    return rows.join(_read(spark, removed, "id bigint"), "id", "left_anti") if removed else rows


def register_rows(spark: SparkSession, register: str) -> DataFrame:
    """The register with the submission that each row came from, if any."""
    return rows_of(spark, writes(spark, register))


def read_register(spark: SparkSession, register: str) -> DataFrame:
    return register_rows(spark, register).select(*STAFF_COLUMNS)


def write_rows(rows: DataFrame, folder: str) -> None:
    """Write rows with all columns of a register; those they lack are NULL."""
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in REGISTER_ROWS]).write.parquet(folder)


def handled_submissions(spark: SparkSession, held: list[dict]) -> DataFrame:
    """Ids of the submissions that were added, whether or not their rows remain, or rejected."""
    found = [e[c] for e in held if e["action"] == "rows" for c in ("folder", "handled")]
    return _read(spark, found, "submission_id bigint").where("submission_id is not null")


def last_id(held: list[dict]) -> int | None:
    return max((e["last_id"] for e in held if e["last_id"] is not None), default=None)


def read_last_id(spark: SparkSession, register: str) -> int | None:
    """The largest id ever given out, or None when the register has never recorded one."""
    return last_id(writes(spark, register))


def issue_ids(spark: SparkSession, register: str, count: int, writer: str) -> int:
    """Give ``count`` ids to ``writer`` and return the id before them; a writer that asks again keeps its own."""
    while True:
        held = writes(spark, register)
        given = ledger.find(held, "ids", writer)
        if given is not None and given["last_id"] - given["start"] >= count:
            return given["start"]
        start = last_id(held) or 0
        if ledger.record(spark, ledger_path(register), len(held), writer=writer, action="ids",
                         start=start, last_id=start + count):
            return start


def largest_id(staff: DataFrame) -> int:
    """The largest id in a register DataFrame, 0 when it is empty."""
    row = staff.agg(F.max("id")).first()
    return 0 if row is None or row[0] is None else int(row[0])


def seed_frame(spark: SparkSession, seed=config.SEED_EMPLOYEES) -> DataFrame:
    rows = [(i + 1, *values) for i, values in enumerate(seed)]
    return spark.createDataFrame(rows, tables.STAFF)


def bootstrap(spark: SparkSession, register: str, source: DataFrame | None = None,
              seed=config.SEED_EMPLOYEES) -> DataFrame:
    """Make sure the register exists with its schema and holds rows.

    A new register takes the rows of ``source``, an existing table that may be None or
    empty, or else the seed with ids ``1..n``.  One whose rows were all removed is seeded
    again under new ids.  A register with rows stays as it is.
    """
    held = writes(spark, register)
    if not held:
        folder = _fresh(register, "data", "first")
        if source is not None:
            write_rows(source, folder)
        if source is None or _read(spark, [folder], REGISTER_ROWS).isEmpty():
            folder = _fresh(register, "data", "first")
            write_rows(seed_frame(spark, seed), folder)
        rows = _read(spark, [folder], REGISTER_ROWS)
        ledger.record(spark, ledger_path(register), 0, writer="first", action="rows", folder=folder,
                      last_id=largest_id(rows), rows=rows.count())
    elif seed and rows_of(spark, held).isEmpty():
        writer = f"seed-{len(held)}"
        start = issue_ids(spark, register, len(seed), writer)
        folder = _fresh(register, "data", writer)
        write_rows(seed_frame(spark, seed).withColumn("id", F.col("id") + start), folder)
        while ledger.find(held := writes(spark, register), "rows", writer) is None:
            ledger.record(spark, ledger_path(register), len(held), writer=writer, action="rows", folder=folder,
                          rows=len(seed))
    return read_register(spark, register)


# ---------------------------------------------------------------- validation

def validate_submissions(forms: DataFrame) -> DataFrame:
    """Check submissions like the entry form: strip, reject blanks, then bad salaries.

    ``forms`` holds one row per submission.  Output: stripped texts, the parsed
    salary for accepted rows, ``accepted`` and ``reject_reason``
    ('blank_field' before 'bad_salary').  The hire date is never checked.
    """
    keep = ["submitted_at"] if "submitted_at" in forms.columns else []
    stripped = forms.select("submission_id", *keep,
                            *[strip_ws(F.col(f)).alias(f) for f in FORM_FIELDS])
    parsed = with_amount(stripped, "salary", "_salary_value")
    blank = reduce(lambda a, b: a | b,
                   [F.coalesce(F.col(f) == F.lit(""), F.lit(True)) for f in FORM_FIELDS])
    checked = parsed.withColumn(
        "reject_reason", F.when(blank, F.lit("blank_field"))
        .when(F.col("_salary_value").isNull(), F.lit("bad_salary")))
    accepted = F.col("reject_reason").isNull()
    return checked.select(
        "submission_id", "name", "position", "department",
        F.when(accepted, F.col("_salary_value")).alias("salary"),
        "hire_date", accepted.alias("accepted"), "reject_reason", *keep)


def number_accepted(checked: DataFrame, last_id: int) -> DataFrame:
    """Accepted submissions with ids ``last_id + 1 ...`` by submitted_at, then submission_id."""
    accepted = checked.where("accepted")
    numbered = number_rows(accepted, [F.col("submitted_at").asc(), F.col("submission_id").asc()],
                           "id", start=last_id + 1)
    return numbered.select("id", "submission_id", "submitted_at", "name", "position", "department",
                           "salary", "hire_date")


def quarantine_rows(forms: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejected submissions as they were typed, all fields, with the reason."""
    reasons = checked.where("not accepted").select("submission_id", "reject_reason")
    return forms.select("submission_id", "submitted_at", *FORM_FIELDS).join(reasons, "submission_id")


def append_submissions(spark: SparkSession, forms: DataFrame, register: str, writer: str,
                       quarantine: str) -> int:
    """Add the valid submissions that nobody handled yet, quarantine the others; return the rows added.

    ``forms`` may hold copies.  If another writer gets in first, what it handled is left
    out and the rest written anew, under the ids reserved already.
    """
    rejected = f"{quarantine.rstrip('/')}/writer={writer}"
    bounds = forms.agg(F.min("submission_id"), F.max("submission_id")).first()
    if bounds[0] is None:
        return 0
    written = None
    while True:
        held = writes(spark, register)
        mine = ledger.find(held, "rows", writer)
        if mine is not None:
            return mine["rows"]
        others = [e for e in held if e["action"] == "rows"]
        if written is not None and written[0] == len(others):
            _, folder, count = written
            if ledger.record(spark, ledger_path(register), len(held), writer=writer, action="rows",
                             folder=folder, handled=rejected, rows=count):
                return count
            continue
        # Parquet skips the stored ids outside of the range that arrived.
        known = handled_submissions(spark, others).where(F.col("submission_id").between(*bounds))
        new = forms.dropDuplicates(["submission_id"]).join(known, "submission_id", "left_anti")
        checked = validate_submissions(new)
        quarantine_rows(new, checked).write.mode("overwrite").parquet(rejected)
        numbered = number_accepted(checked, 0)
        count, folder = numbered.count(), None
        if count:
            start = issue_ids(spark, register, count, writer)
            folder = _fresh(register, "data", writer)
            write_rows(numbered.withColumn("id", F.col("id") + F.lit(start)), folder)
        written = len(others), folder, count


def intake(spark: SparkSession, forms: DataFrame, register: str, base: DataFrame | None,
           quarantine: str, writer: str | None = None) -> DataFrame:
    """Append new submissions to the register and return the rows that came from submissions.

    A register that never held rows first takes those of ``base``.  Submissions that
    already are in the register, or were before they were removed, are not appended again.
    """
    if base is not None:
        bootstrap(spark, register, base, seed=())
    append_submissions(spark, forms, register, writer or f"intake-{uuid.uuid4().hex[:12]}", quarantine)
    return submitted_rows(spark, register)


def submitted_rows(spark: SparkSession, register: str) -> DataFrame:
    return register_rows(spark, register).where("submission_id is not null").select(
        "id", "submission_id", *FORM_FIELDS)


# ---------------------------------------------------------------- removals

def removal_counts(staff: DataFrame, removals: DataFrame) -> DataFrame:
    """Rows removed by each request, applied in order of requested_at, then removal_id.

    Only the first request for an id present in the register removes a row.
    The first request per id is found with a partial aggregate, so an id
    requested very often costs one row in the shuffle, not all its requests.
    """
    firsts = removals.groupBy("staff_id").agg(
        F.min(F.struct("requested_at", "removal_id")).alias("first"))
    present = firsts.join(staff.select(F.col("id").alias("staff_id")), "staff_id", "left_semi")
    hits = present.select(F.col("first.removal_id").alias("removal_id"),
                          F.lit(1).cast("bigint").alias("hit"))
    return (removals.join(hits, "removal_id", "left")
            .select("removal_id", "staff_id",
                    F.coalesce(F.col("hit"), F.lit(0).cast("bigint")).alias("rows_affected")))


def apply_removals(spark: SparkSession, register: str, removals: DataFrame,
                   new_version: str) -> tuple[DataFrame, int]:
    """Write the register's remaining rows as a new version; return it and the rows removed.

    The register itself is not changed.  The new version takes along the last id given
    out and the submissions handled, so neither comes back.
    """
    held = writes(spark, register)
    rows = rows_of(spark, held)
    requested = removals.select(F.col("staff_id").alias("id")).distinct()
    affected = rows.join(requested, "id", "left_semi").count()
    folder, handled = (_fresh(new_version, kind, "first") for kind in ("data", "handled"))
    handled_submissions(spark, held).distinct().write.parquet(handled)
    write_rows(rows.join(requested, "id", "left_anti"), folder)
    if not ledger.record(spark, ledger_path(new_version), 0, writer="first", action="rows", folder=folder,
                         handled=handled, last_id=last_id(held) or 0, rows=-affected):
        raise FileExistsError(f"{new_version} already holds a register")
    return read_register(spark, new_version), affected


def remove(spark: SparkSession, register: str, removals: DataFrame, writer: str,
           up_to: int | None = None) -> int:
    """Remove rows from the register itself, beside other writers; return how many.

    A request removes the row that holds its ``staff_id`` at ``requested_at``; rows that came
    with a later submission stay, also when a request is read again.  With ``up_to``,
    requests for greater ids remove nothing.
    """
    held = writes(spark, register)
    mine = ledger.find(held, "removal", writer)
    if mine is None:
        before = _read(spark, [e["handled"] for e in held if e["action"] == "removal"], "removal_id bigint")
        new = removals.join(before, "removal_id", "left_anti")
        if up_to is not None:
            new = new.where(F.col("staff_id") <= up_to)
        # One row for each id, however often it was requested.
        latest = new.groupBy(F.col("staff_id").alias("id")).agg(F.max("requested_at").alias("requested_at"))
        gone = rows_of(spark, held).join(latest, "id") \
            .where("submitted_at is null or submitted_at <= requested_at").select("id")
        folder, handled = (_fresh(register, kind, writer) for kind in ("removed", "requests"))
        gone.write.parquet(folder)
        removals.select("removal_id").write.parquet(handled)
        count = spark.read.parquet(folder).count()
        while (mine := ledger.find(held, "removal", writer)) is None:
            ledger.record(spark, ledger_path(register), len(held), writer=writer, action="removal",
                          folder=folder, handled=handled, rows=count)
            held = writes(spark, register)
    return mine["rows"]


def upkeep(spark: SparkSession, forms: DataFrame, removals: DataFrame, register: str, quarantine: str) -> DataFrame:
    """Apply submissions and removal requests to one register in order of time, and return it.

    Ids follow the order of the accepted submissions, whatever is removed in between, and a
    request finds a new row only if it came after the submission.  So both can be applied
    to all rows at once, without a replay.  What earlier runs handled changes nothing.
    """
    run = uuid.uuid4().hex[:12]
    append_submissions(spark, forms, register, f"upkeep-{run}", quarantine)
    remove(spark, register, removals, f"upkeep-{run}")
    return read_register(spark, register)
