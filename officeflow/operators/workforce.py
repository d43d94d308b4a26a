"""Who worked when: employments from submissions and removals, and monthly staffing figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officeflow.operators import intake as I


def employments(staff: DataFrame, forms: DataFrame, removals: DataFrame) -> DataFrame:
    """Every row the register ever holds, with ``joined_at`` and ``removed_at``.

    Rows of ``staff`` were there from the start and have no ``joined_at``.  A request removes
    the row that holds its id at that time; later ones for the same id do nothing.
    """
    added = I.number_accepted(I.validate_submissions(forms), I.largest_id(staff))
    rows = staff.select("id", "department", "salary", F.lit(None).cast("timestamp_ntz").alias("joined_at")) \
        .unionAll(added.select("id", "department", "salary", "submitted_at"))
    # An id requested very often is one row for each time, and AQE splits it where that is still too much.
    asked = removals.select(F.col("staff_id").alias("id"), "requested_at").distinct()
    removed = (rows.select("id", "joined_at").join(asked, "id")
               .where("joined_at is null or requested_at >= joined_at")
               .groupBy("id").agg(F.min("requested_at").alias("removed_at")))
    return rows.join(removed, "id", "left")


def by_month(employed: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Headcount changes and payroll per department for each month from ``first`` to ``last``.

    People are first counted by the months in which they joined and left, so what is spread
    over the calendar does not grow with the staff.  Payroll only ever adds the salaries of
    those present: taking leavers off a running total would lose small salaries beside huge ones.
    """
    def month(column: str):
        return F.trunc(F.to_date(column), "month")

    groups = employed.groupBy("department", month("joined_at").alias("came"), month("removed_at").alias("left")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("salary").alias("salaries"))
    calendar = F.sequence(*[F.trunc(F.lit(t).cast("date"), "month") for t in (first, last)],
                          F.expr("interval 1 month"))
    spread = groups.withColumn("month", F.explode(calendar))
    present = F.coalesce(F.col("came") <= F.col("month"), F.lit(True)) \
        & F.coalesce(F.col("left") > F.col("month"), F.lit(True))

    def people(condition):
        return F.sum(F.when(condition, F.col("people")).otherwise(0))

    return spread.groupBy("month", "department").agg(
        people(F.col("came") == F.col("month")).alias("joined"),
        people(F.col("left") == F.col("month")).alias("removed"),
        people(present).alias("closing"),
        F.coalesce(F.sum(F.when(present, F.col("salaries"))), F.lit(0.0)).alias("payroll"),
    ).select("month", "department", (F.col("closing") - F.col("joined") + F.col("removed")).alias("opening"),
             "joined", "removed", "closing", "payroll")
