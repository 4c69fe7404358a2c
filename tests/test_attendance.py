"""Attendance, leave and absence plans."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import attendance as at
from tests.oracle import assert_matches, duck

CASES = [
    (at.first_punches, at.FIRST_PUNCHES_SQL, ["emp_code", "day"]),
    (at.open_days, at.OPEN_DAYS_SQL, ["day"]),
    (at.leave_status, at.LEAVE_STATUS_SQL, ["emp_code", "leave_date"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key):
    assert_matches(fn(spark, sf01), duck(sf01, sql), key)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key):
    assert_matches(fn(spark, odd), duck(odd, sql), key)


def test_gaps_add_up(spark, sf01):
    rows = at.attendance_gaps(spark, sf01).collect()
    assert rows
    for r in rows:
        days = (r["last_day"] - r["first_day"]).days + 1
        assert r["present"] + r["absent"] <= days
        assert r["weekend_absent"] + r["weekday_absent"] == r["absent"]
        assert r["longest_streak"] <= r["absent"]


def test_absences_reasons(spark, sf01):
    ab = at.absences(spark, sf01)
    assert ab.groupBy("emp_code", "day").count().where("count > 1").count() == 0
    assert {r["reason"] for r in ab.select("reason").distinct().collect()} <= {at.REASON_ABSENT, at.REASON_LEAVE}
    od = {r["day"] for r in at.open_days(spark, sf01).collect()}
    absent = ab.where(F.col("reason") == at.REASON_ABSENT).collect()
    assert all(r["day"] in od for r in absent)
