"""Register jobs: load, bootstrap, search, aggregate, report, intake and removal."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow import config
from officeflow.operators import intake as I
from officeflow.operators import register as R
from officeflow.operators import reports as T
from officeflow.operators import workforce as W
from officeflow.plans.rates import current_rates
from officeflow.sources import tables
from officeflow.sources.storage import new_run_folder, path_has_data


def _staff(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "staff")


def staff_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole register with its declared schema (the refresh action)."""
    return R.register_rows(_staff(spark, root))


def register_bootstrap(spark: SparkSession, root: str, register: str | None = None,
                       seed=config.SEED_EMPLOYEES) -> DataFrame:
    """Adopt the staff table as the register, or create and seed one when it is absent or empty."""
    path = tables.table_path(root, "staff")
    source = _staff(spark, root) if path_has_data(spark, path) else None
    return I.bootstrap(spark, register or new_run_folder(spark, "register"), source, seed)


def staff_by_id(spark: SparkSession, root: str) -> DataFrame:
    return R.by_id(_staff(spark, root))


def staff_count(spark: SparkSession, root: str) -> DataFrame:
    return R.count_rows(_staff(spark, root))


def staff_field_projection(spark: SparkSession, root: str, field: str = "department") -> DataFrame:
    return R.pick_field(_staff(spark, root), field)


def name_search(spark: SparkSession, root: str, term: str = config.DEFAULT_NAME_TERM) -> DataFrame:
    return R.name_search(_staff(spark, root), term)


def department_search(spark: SparkSession, root: str,
                      term: str = config.DEFAULT_DEPARTMENT_TERM) -> DataFrame:
    return R.department_search(_staff(spark, root), term)


def min_salary_filter(spark: SparkSession, root: str,
                      bound: str = config.DEFAULT_MIN_SALARY) -> DataFrame:
    return R.min_salary_filter(_staff(spark, root), bound)


def staff_search(spark: SparkSession, root: str, name_term: str = config.DEFAULT_NAME_TERM,
                 department_term: str = config.DEFAULT_DEPARTMENT_TERM,
                 min_salary: str = config.DEFAULT_MIN_SALARY) -> DataFrame:
    return R.search(_staff(spark, root), name_term, department_term, min_salary)


def above_average_salary(spark: SparkSession, root: str) -> DataFrame:
    return R.above_average(_staff(spark, root))


def salary_bands(spark: SparkSession, root: str) -> DataFrame:
    return R.salary_bands(_staff(spark, root))


def salary_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.band_counts(_staff(spark, root))


def department_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.department_stats(_staff(spark, root))


def department_report(spark: SparkSession, root: str) -> DataFrame:
    return R.department_report(_staff(spark, root))


def department_avg_salary(spark: SparkSession, root: str) -> DataFrame:
    return R.department_avg_salary(_staff(spark, root))


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return R.department_headcount(_staff(spark, root))


def department_share(spark: SparkSession, root: str) -> DataFrame:
    return R.department_share(_staff(spark, root))


def hiring_timeline(spark: SparkSession, root: str) -> DataFrame:
    return R.hiring_timeline(_staff(spark, root))


def department_stats_text(spark: SparkSession, root: str) -> DataFrame:
    return T.department_stats_text(_staff(spark, root))


def above_average_text(spark: SparkSession, root: str) -> DataFrame:
    return T.above_average_text(_staff(spark, root))


def department_report_text(spark: SparkSession, root: str) -> DataFrame:
    return T.department_report_text(_staff(spark, root))


def salary_report_text(spark: SparkSession, root: str) -> DataFrame:
    return T.salary_report_text(_staff(spark, root))


def department_salary_in_currencies(spark: SparkSession, root: str) -> DataFrame:
    """The department report's mean salaries also in dollars and euros at the current rates."""
    rates = current_rates(spark, root)
    report = R.department_report(_staff(spark, root))
    return R.salary_in_currencies(report, rates["usd_to_rub"], rates["eur_to_rub"])


def department_salary_history(spark: SparkSession, root: str) -> DataFrame:
    return R.salary_history(_staff(spark, root))


def write_reports(staff: DataFrame, folder: str) -> DataFrame:
    """Write every register report as a text file folder; return the written pieces.

    Each report is computed once, into the table ``pieces``.  Pieces are range-sorted
    across tasks, so part files concatenated in name order give the report; no task
    or driver holds a whole report.
    """
    base = folder.rstrip("/")
    reports = T.report_texts(staff)
    reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), "part", "by_number", "by_id", "by_text", "text")
        for name, df in reports.items()]).write.mode("overwrite").parquet(f"{base}/pieces")
    pieces = staff.sparkSession.read.parquet(f"{base}/pieces")
    for name in reports:
        pieces.where(F.col("report") == name).orderBy(*T.piece_order()) \
            .select(F.regexp_replace("text", r"\n\z", "").alias("value")) \
            .write.mode("overwrite").text(f"{base}/{name}")
    return pieces


def register_report_bundle(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Compute every register report and write each as a text file of the report folder."""
    return write_reports(_staff(spark, root), folder or new_run_folder(spark, "reports"))


def staff_form_validation(spark: SparkSession, root: str) -> DataFrame:
    forms = tables.read_distinct(spark, root, "staff_forms")
    return I.validate_submissions(forms).drop("submitted_at")


def staff_intake(spark: SparkSession, root: str, register: str | None = None) -> DataFrame:
    """Validate submissions, number accepted ones after the last id and append them."""
    run = register or new_run_folder(spark, "intake")
    forms = tables.read_distinct(spark, root, "staff_forms")
    return I.intake(spark, forms, run, _staff(spark, root), f"{run.rstrip('/')}/quarantine")


def staff_removal(spark: SparkSession, root: str, register: str | None = None,
                  new_version: str | None = None) -> DataFrame:
    """Apply every removal request and publish the remaining rows as a new register version."""
    register = register or new_run_folder(spark, "register")
    I.bootstrap(spark, register, _staff(spark, root), seed=())
    remaining, _affected = I.apply_removals(
        spark, register, tables.read_table(spark, root, "staff_removals"),
        new_version or new_run_folder(spark, "register-version"))
    return remaining


def staff_removal_counts(spark: SparkSession, root: str) -> DataFrame:
    staff = _staff(spark, root)
    removals = tables.read_table(spark, root, "staff_removals")
    return I.removal_counts(staff, removals)


def register_upkeep(spark: SparkSession, root: str, register: str | None = None) -> DataFrame:
    """Keep one register in use: apply all submissions and removal requests in order of time."""
    register = register or new_run_folder(spark, "register")
    I.bootstrap(spark, register, _staff(spark, root))
    return I.upkeep(spark, tables.read_distinct(spark, root, "staff_forms"),
                    tables.read_table(spark, root, "staff_removals"), register,
                    f"{register.rstrip('/')}/quarantine")


def shared_register(spark: SparkSession, root: str, register: str | None = None) -> DataFrame:
    """Run batch intake, streaming intake and removal on one register at the same time.

    Requests remove only rows that the register started with.
    """
    from officeflow.streaming.intake import intake_stream

    register = (register or new_run_folder(spark, "register")).rstrip("/")
    staff = _staff(spark, root)
    I.bootstrap(spark, register, staff)
    started_with = I.writes(spark, register)[0]["last_id"]
    forms = tables.read_distinct(spark, root, "staff_forms")
    removals = tables.read_table(spark, root, "staff_removals")
    with ThreadPoolExecutor(3) as writers:
        for done in [
            writers.submit(I.intake, spark, forms, register, None, f"{register}/quarantine", "batch"),
            writers.submit(intake_stream, spark, root, register, staff),
            writers.submit(I.remove, spark, register, removals, "removals", started_with),
        ]:
            done.result()
    return I.register_rows(spark, register).select(
        F.when(F.col("submission_id").isNull(), "start").otherwise("form").alias("source"),
        F.coalesce("submission_id", "id").alias("source_id"), *R.STAFF_COLUMNS)


def register_cleaning(spark: SparkSession, root: str, new_version: str | None = None) -> DataFrame:
    """Write the cleaned register as a new version; the source stays as it is."""
    return I.bootstrap(spark, new_version or new_run_folder(spark, "register-version"),
                       R.cleaned(_staff(spark, root)), seed=())


def staff_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Make each person of the register one row, as corrected employees stand in it twice.

    Writes a new register version to ``register``, and to ``replaced_ids`` the id that stands
    for each id merged away.  The source stays as it is.
    """
    base = (folder or new_run_folder(spark, "merged-register")).rstrip("/")
    R.with_person(R.cleaned(_staff(spark, root))).write.parquet(f"{base}/cleaned")
    rows = spark.read.parquet(f"{base}/cleaned")
    R.merge_people(rows).write.parquet(f"{base}/people")
    people = spark.read.parquet(f"{base}/people")
    rows.select("id", "person").join(people.select("person", F.col("id").alias("replaced_by")), "person") \
        .where("id <> replaced_by").select("id", "replaced_by").write.parquet(f"{base}/replaced_ids")
    I.bootstrap(spark, f"{base}/register", people, seed=())
    return people.select(*R.STAFF_COLUMNS, "merged_rows")


def workforce_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Joiners, leavers, headcount and payroll of each department and calendar month."""
    staff = _staff(spark, root)
    forms = tables.read_distinct(spark, root, "staff_forms")
    removals = tables.read_table(spark, root, "staff_removals")
    times = forms.select(F.col("submitted_at").alias("at")).unionAll(removals.select("requested_at"))
    first, last = times.agg(F.to_date(F.min("at")), F.to_date(F.max("at"))).first()
    return W.by_month(W.employments(I.seed_frame(spark) if staff.isEmpty() else staff, forms, removals), first, last)
