"""Register operators on the ten seed employees, plus odd rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from officeflow import config
from officeflow.operators import intake as I
from officeflow.operators import register as R
from officeflow.sources import tables


@pytest.fixture()
def seed(spark):
    return I.seed_frame(spark)


def ids(df):
    return [r["id"] for r in df.collect()]


def test_department_report_order_and_values(seed):
    rows = R.department_report(seed).collect()
    assert [r["department"] for r in rows] == ["Legal", "IT", "Sales", "Finance", "Marketing", "HR"]
    it = rows[1]
    assert (it["rank"], it["total_employees"], it["min_salary"], it["max_salary"], it["avg_salary"]) \
        == (2, 4, 68000.0, 90000.0, 82750.0)


def test_department_share_labels(seed):
    got = {r["department"]: (r["share_pct"], r["share_label"])
           for r in R.department_share(seed).collect()}
    assert got["IT"] == (40.0, "40.0%")
    assert got["Legal"] == (10.0, "10.0%")


def test_above_average_and_bands(seed):
    assert ids(R.above_average(seed)) == [10, 3, 6, 1]
    bands = {r["id"]: r["salary_category"] for r in R.salary_bands(seed).collect()}
    assert {i for i, b in bands.items() if b == config.BAND_HIGH} == {1, 3, 6, 10}
    assert {i for i, b in bands.items() if b == config.BAND_MEDIUM} == {2, 4, 7, 9}
    assert {i for i, b in bands.items() if b == config.BAND_LOW} == {5, 8}
    counts = R.band_counts(seed).first()
    assert (counts["high_count"], counts["medium_count"], counts["low_count"]) == (4, 4, 2)


def test_searches(seed):
    assert sorted(ids(R.name_search(seed, "ова"))) == [3, 5, 7]
    assert ids(R.name_search(seed, "Иван")) == [1]
    assert ids(R.name_search(seed, "иван")) == []
    assert sorted(ids(R.department_search(seed, "it"))) == [1, 3, 6, 8]
    assert ids(R.department_search(seed, "h_")) == [5]
    assert len(ids(R.department_search(seed, "%"))) == 10
    assert ids(R.department_search(seed, "\\")) == []
    assert sorted(ids(R.search(seed, department_term="it", min_salary="85000"))) == [1, 3, 6]
    assert len(ids(R.min_salary_filter(seed, "abc"))) == 10
    assert len(ids(R.search(seed, "", " ", ""))) == 10


def test_by_id_and_count(seed):
    rows = R.by_id(seed).collect()
    assert [r["row_number"] for r in rows] == list(range(1, 11))
    assert R.count_rows(seed).first()[0] == 10
    assert R.count_rows(seed.limit(0)).first()[0] == 0


def test_removal_then_intake_never_reuses_ids(spark, seed, scratch):
    removals = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 10), (2, dt.datetime(2024, 1, 2), 99),
         (3, dt.datetime(2024, 1, 3), 10)], tables.STAFF_REMOVALS)
    counts = {r["removal_id"]: r["rows_affected"] for r in I.removal_counts(seed, removals).collect()}
    assert counts == {1: 1, 2: 0, 3: 0}
    register, version = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    I.bootstrap(spark, register, seed)
    remaining, affected = I.apply_removals(spark, register, removals, version)
    assert affected == 1 and sorted(ids(remaining)) == list(range(1, 10))
    # Made-up submissions: one good, one with a blank name, one with a bad salary.
    forms = spark.createDataFrame(
        [(100, dt.datetime(2024, 2, 1), " Новый ", "Тестировщик", "QA", "70000", "2024-02-01"),
         (101, dt.datetime(2024, 2, 2), "  ", "X", "Y", "abc", "soon"),
         (102, dt.datetime(2024, 2, 3), "Другой", "X", "Y", "1,5", "soon")], tables.STAFF_FORMS)
    appended = I.intake(spark, forms, version, remaining, os.path.join(scratch, "q"))
    got = appended.collect()
    assert [(r["id"], r["name"], r["salary"]) for r in got] == [(11, "Новый", 70000.0)]
    reasons = {r["submission_id"]: r["reject_reason"]
               for r in spark.read.parquet(os.path.join(scratch, "q")).collect()}
    assert reasons == {101: "blank_field", 102: "bad_salary"}


def test_validation_rules(spark):
    # Made-up submissions exercising the strip and parse rules.
    forms = spark.createDataFrame(
        [(1, None, "　Имя\t", "P", "D", " -5 ", "soon"),
         (2, None, "", "P", "D", "abc", "x"),
         (3, None, "N", "P", "D", "75000d", "x"),
         (4, None, "N", None, "D", "1", "x")], tables.STAFF_FORMS)
    got = {r["submission_id"]: r for r in I.validate_submissions(forms).collect()}
    assert got[1]["accepted"] and got[1]["salary"] == -5.0 and got[1]["name"] == "Имя"
    assert got[2]["reject_reason"] == "blank_field"
    assert got[3]["reject_reason"] == "bad_salary" and got[3]["salary"] is None
    assert got[4]["reject_reason"] == "blank_field"


def test_bootstrap_seeds_only_when_empty(spark, scratch):
    register = os.path.join(scratch, "reg")
    first = I.bootstrap(spark, register)
    assert sorted(ids(first)) == list(range(1, 11))
    again = I.bootstrap(spark, register)
    assert again.count() == 10
    assert I.read_last_id(spark, register) == 10


def test_report_files_read_like_the_desktop_reports(spark, seed, scratch):
    import glob

    from officeflow.plans.register import write_reports

    folder = os.path.join(scratch, "reports")
    write_reports(seed, folder)

    def text(name):
        return "".join(open(f, encoding="utf-8").read()
                       for f in sorted(glob.glob(os.path.join(folder, name, "part-*"))))

    above = text("above_average")
    assert above == ("Сотрудники с зарплатой выше средней:\n" + "=" * 50 + "\n"
                     "Зайцева Татьяна - Юрист - 95000.00 руб.\n"
                     "Сидорова Анна - Аналитик - 90000.00 руб.\n"
                     "Морозов Алексей - Разработчик - 88000.00 руб.\n"
                     "Иванов Иван - Разработчик - 85000.00 руб.\n")
    dept = text("department_report")
    assert dept.startswith("ОТЧЕТ ПО ОТДЕЛАМ\n" + "=" * 60 + "\n\nОТДЕЛ: Legal\n")
    assert dept.count("-" * 40 + "\n") == 6
    salary = text("salary_report")
    assert salary.startswith("ОТЧЕТ ПО ЗАРПЛАТАМ\n" + "=" * 60 + "\n\nРаспределение по категориям:\n"
                             "  Высокая зарплата: 4 сотрудников\n")
    assert "\n\n" + "=" * 60 + "\n\nДетальная информация:\n" + "-" * 60 + "\n" in salary
    assert salary.endswith("Новикова Елена (HR-менеджер) - HR - 65000.00 руб. [Низкая]\n")


def test_reading_a_table_with_another_schema_fails(spark, scratch):
    from officeflow.sources.tables import SchemaMismatch, read_table

    # A made-up register whose salary is stored as text.
    spark.createDataFrame([(1, "A", None, None, "85000", None)],
                          "id bigint, name string, position string, department string, "
                          "salary string, hire_date string") \
        .coalesce(1).write.parquet(os.path.join(scratch, "staff.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "staff")


def test_cleaning_unifies_spellings_and_changes_nothing_twice(spark):
    rows = [(1, " И\u0306ван \t Б\u00a0", "", "Поддержка ", 1.0, "29.02.2024"), (2, "\u3000", None, "поддержка", None, "soon"),
            (3, "A\u030a", "x", "ПОДДЕРЖКА", 2.0, "2031-02-30"), (4, "b", "x", "поддержка", 2.0, " 2024-01-02 "),
            (5, "b", "x", "Поддержка", 2.0, "31.02.2024"), (6, "b", "x", " ", 2.0, "")]
    once = R.cleaned(spark.createDataFrame(rows, tables.STAFF))
    got = [tuple(r) for r in once.orderBy("id").collect()]
    assert got == [(1, "\u0419ван Б", None, "Поддержка", 1.0, "2024-02-29"), (2, "", None, "Поддержка", None, "soon"),
                   (3, "\u00c5", "x", "Поддержка", 2.0, "2031-02-30"), (4, "b", "x", "Поддержка", 2.0, "2024-01-02"),
                   (5, "b", "x", "Поддержка", 2.0, "31.02.2024"), (6, "b", "x", None, 2.0, None)]
    assert [tuple(r) for r in R.cleaned(once).orderBy("id").collect()] == got
