"""Employee register: projections, searches, bands and per-department aggregates.

All operators take the register as a DataFrame with the six declared columns
(``id, name, position, department, salary, hire_date``) and return a lazy
DataFrame.  Department and hire-date groups compare values exactly: case,
surrounding spaces and empty text each form their own group and NULL is one
group.  Aggregation is partial (map-side) before the shuffle, so a department
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officeflow import config
from officeflow.functions.numbers import NUMBER_PATTERN, fixed_plain
from officeflow.functions.ordering import number_rows
from officeflow.functions.text import contains_term, one_line, strip_text, strip_ws

STAFF_COLUMNS = ("id", "name", "position", "department", "salary", "hire_date")
PICKABLE_FIELDS = ("name", "position", "department", "salary", "hire_date")


def register_rows(staff: DataFrame) -> DataFrame:
    """The register's six columns, unchanged (the refresh action)."""
    return staff.select(*STAFF_COLUMNS)


def count_rows(staff: DataFrame) -> DataFrame:
    """One row: the number of register rows (0 for an empty register)."""
    return staff.agg(F.count(F.lit(1)).alias("employee_count"))


def by_id(staff: DataFrame) -> DataFrame:
    """Every row with ``row_number``, its 1-based position in ascending id order.

    Rows come out partition by partition in ``row_number`` order (the
    numbering already range-sorted them), so no second sort is added.
    """
    numbered = number_rows(register_rows(staff), [F.col("id").asc()], "row_number")
    return numbered.select("row_number", *STAFF_COLUMNS)


def pick_field(staff: DataFrame, field: str) -> DataFrame:
    """One chosen column for every row, duplicates kept; an unknown choice gives all columns."""
    if field in PICKABLE_FIELDS:
        return staff.select(field)
    return register_rows(staff)


# ---------------------------------------------------------------- searches

def min_salary_predicate(bound_text: str | None) -> Column | None:
    """``salary >= bound`` for a readable bound; None (no filter) otherwise.

    The bound is a single parameter, so it is checked once on the driver with
    the same rule the amount parser applies to data.
    """
    bound = _parse_bound(bound_text)
    if bound is None:
        return None
    return F.col("salary") >= F.lit(bound)


def _parse_bound(text: str | None) -> float | None:
    stripped = strip_text(text)
    if not stripped or not re.fullmatch(NUMBER_PATTERN.strip("^$"), stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


def search(staff: DataFrame, name_term: str | None = None, department_term: str | None = None,
           min_salary: str | None = None) -> DataFrame:
    """Rows passing every given criterion; blank criteria and unreadable bounds are not applied."""
    predicates = [p for p in (
        contains_term(F.col("name"), name_term),
        contains_term(F.col("department"), department_term),
        min_salary_predicate(min_salary),
    ) if p is not None]
    rows = register_rows(staff)
    if not predicates:
        return rows
    return rows.where(reduce(lambda a, b: a & b, predicates))


def name_search(staff: DataFrame, term: str | None = config.DEFAULT_NAME_TERM) -> DataFrame:
    return search(staff, name_term=term)


def department_search(staff: DataFrame,
                      term: str | None = config.DEFAULT_DEPARTMENT_TERM) -> DataFrame:
    return search(staff, department_term=term)


def min_salary_filter(staff: DataFrame,
                      bound: str | None = config.DEFAULT_MIN_SALARY) -> DataFrame:
    return search(staff, min_salary=bound)


# ---------------------------------------------------------------- salary rules

def above_average(staff: DataFrame) -> DataFrame:
    """Rows paid strictly above the register-wide mean, ranked by salary desc, then id."""
    mean = staff.select(F.avg("salary")).scalar()
    chosen = staff.where(F.col("salary") > mean).select("id", "name", "position", "salary")
    ranked = number_rows(chosen, [F.col("salary").desc(), F.col("id").asc()], "rank")
    return ranked.select("rank", "id", "name", "position", "salary")


def salary_band(salary: Column | str = "salary",
                low_below: float = config.BAND_LOW_BELOW,
                medium_below: float = config.BAND_MEDIUM_BELOW) -> Column:
    """Low under ``low_below``, medium under ``medium_below``, else high (NULL included)."""
    s = F.col(salary) if isinstance(salary, str) else salary
    return (F.when(s < F.lit(low_below), F.lit(config.BAND_LOW))
            .when(s < F.lit(medium_below), F.lit(config.BAND_MEDIUM))
            .otherwise(F.lit(config.BAND_HIGH)))


def banded(staff: DataFrame) -> DataFrame:
    """Every row with its band, in no particular order (no sort of the register)."""
    return staff.select("id", "name", "position", "department", "salary",
                        salary_band().alias("salary_category"))


def salary_bands(staff: DataFrame) -> DataFrame:
    """Every row with its band, highest salary first (NULL first), then id."""
    return banded(staff).orderBy(F.col("salary").desc_nulls_first(), F.col("id").asc())


def band_counts(staff: DataFrame) -> DataFrame:
    """One row with the number of rows in each band; an empty band reports 0."""
    band = salary_band()
    return staff.agg(
        F.count_if(band == config.BAND_HIGH).alias("high_count"),
        F.count_if(band == config.BAND_MEDIUM).alias("medium_count"),
        F.count_if(band == config.BAND_LOW).alias("low_count"),
    )


# ---------------------------------------------------------------- per department

def department_stats(staff: DataFrame) -> DataFrame:
    """Headcount (all rows) and mean of non-NULL salaries per exact department value."""
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("count"), F.avg("salary").alias("avg_salary"))


def department_report(staff: DataFrame) -> DataFrame:
    """Headcount, min, max and mean salary per department, ranked by mean salary."""
    groups = staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
    )
    ranked = number_rows(
        groups, [F.col("avg_salary").desc_nulls_last(), F.col("department").asc_nulls_last()],
        "rank")
    return ranked.select("rank", "department", "total_employees", "min_salary",
                         "max_salary", "avg_salary").orderBy("rank")


def department_avg_salary(staff: DataFrame) -> DataFrame:
    """Bar-chart data: mean salary, headcount and a whole-number label per department."""
    stats = department_stats(staff)
    label = F.coalesce(fixed_plain("avg_salary", 0), F.lit("None"))
    return (stats.select("department", "avg_salary", "count", label.alias("label"))
            .orderBy(F.col("avg_salary").desc_nulls_last(), F.col("department").asc_nulls_last()))


def department_headcount(staff: DataFrame) -> DataFrame:
    """Pie-chart data: rows per department, largest first."""
    return (staff.groupBy("department").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("department").asc_nulls_first()))


def department_share(staff: DataFrame) -> DataFrame:
    """Each department's percentage of all rows and its one-decimal pie label."""
    counts = staff.groupBy("department").agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    share = (F.col("count") * F.lit(100)).cast("double") / total.cast("double")
    return (counts.select("department", "count", share.alias("share_pct"))
            .withColumn("share_label", F.concat(fixed_plain("share_pct", 1), F.lit("%")))
            .orderBy(F.col("count").desc(), F.col("department").asc_nulls_first()))


def hiring_timeline(staff: DataFrame) -> DataFrame:
    """Rows per exact hire-date text, in text order with NULL first; no gap filling."""
    return (staff.groupBy("hire_date").agg(F.count(F.lit(1)).alias("hire_count"))
            .orderBy(F.col("hire_date").asc_nulls_first()))


def iso_date_text(text: Column) -> Column:
    """A date written YYYY-MM-DD or DD.MM.YYYY as YYYY-MM-DD, whether or not it exists; else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text) \
        .when(text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.concat_ws(
            "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))


def existing_date(text: Column) -> Column:
    """The date of :func:`iso_date_text` if the calendar has it, else NULL."""
    iso = iso_date_text(text)
    return F.when(iso.try_cast("date").isNotNull() & ~iso.startswith("0000"), iso)


def salary_history(staff: DataFrame) -> DataFrame:
    """Headcount and mean salary per department and year of hire (NULL when the date is unreadable)."""
    iso = iso_date_text(strip_ws(F.col("hire_date")))
    return staff.groupBy("department", F.year(iso.try_cast("date")).alias("hire_year")).agg(
        F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("avg_salary"))


def cleaned(staff: DataFrame) -> DataFrame:
    """The register with one spelling for each department, one form of date and plain spacing.

    Departments equal in lower case take the spelling that most of their rows have, of
    equally common ones the first by code points.  Dates that exist are written
    YYYY-MM-DD; other texts stay.  Fields left empty become NULL, a name ''.
    """
    text = {c: F.nullif(one_line(c), F.lit("")) for c in ("position", "department", "hire_date")}
    rows = staff.select("id", F.coalesce(one_line("name"), F.lit("")).alias("name"),
                        *[value.alias(c) for c, value in text.items()], "salary")
    folded = F.lower("department")
    counts = rows.where("department is not null").groupBy("department").count()
    chosen = counts.groupBy(folded.alias("folded")).agg(
        F.min_by("department", F.struct((-F.col("count")).alias("less"), "department")).alias("spelling"))
    return (rows.join(chosen, folded == F.col("folded"), "left")
            .select("id", "name", "position", F.col("spelling").alias("department"), "salary",
                    F.coalesce(existing_date(F.col("hire_date")), F.col("hire_date")).alias("hire_date")))


def with_person(rows: DataFrame) -> DataFrame:
    """Cleaned rows with ``person``, equal for rows of one name (in any case) and hire date.

    A row that lacks a name or an existing hire date is a person of its own.
    """
    date = existing_date(F.col("hire_date"))
    known = (F.col("name") != "") & date.isNotNull()
    return rows.withColumn("person", F.struct(
        F.when(known, F.lower("name")).alias("name"), F.when(known, date).alias("hire_date"),
        F.when(~known, F.col("id")).alias("id")))


def merge_people(rows: DataFrame) -> DataFrame:
    """One row for each ``person``: the newest row, its gaps filled from the next newest with a value."""
    def newest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("id"))).alias(column)

    return rows.groupBy("person").agg(
        F.max("id").alias("id"), F.max_by("name", "id").alias("name"), newest("position"), newest("department"),
        newest("salary"), F.max_by("hire_date", "id").alias("hire_date"), F.count(F.lit(1)).alias("merged_rows"))


def salary_in_currencies(report: DataFrame, usd_to_rub: float, eur_to_rub: float) -> DataFrame:
    """Mean salaries (roubles) also in dollars and euros at the given rouble prices."""
    return report.select(
        "department", "total_employees", "avg_salary",
        F.try_divide(F.col("avg_salary"), F.lit(float(usd_to_rub))).alias("avg_usd"),
        F.try_divide(F.col("avg_salary"), F.lit(float(eur_to_rub))).alias("avg_eur"))
