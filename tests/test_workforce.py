import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tierflow.operators import versions
from tierflow.plans import workforce

DAY = dt.date(2024, 1, 1)


def test_timeline_names_the_version_in_effect_on_every_day(spark):
    pick = random.Random(3)
    rows = []
    for i in range(120):
        start = DAY + dt.timedelta(days=pick.randint(0, 20))
        end = start + dt.timedelta(days=pick.randint(-2, 12))
        rows.append((pick.choice("abcd"), i, pick.choice([start] * 9 + [None]), pick.choice([end] * 9 + [None]),
                     pick.choice([None, None, start + dt.timedelta(days=pick.randint(0, 9))]), pick.choice(["x", None])))
    dim = spark.createDataFrame(rows, "code string, id int, start date, end date, cancelled date, rank string").repartition(3)
    ranges = versions.effective_ranges(dim, "code", "id", "start", "end", "cancelled", ["rank"]).collect()
    found = {}
    for r in ranges:
        for n in range((r.valid_to - r.valid_from).days + 1):
            assert (r.code, r.valid_from + dt.timedelta(days=n)) not in found
            found[r.code, r.valid_from + dt.timedelta(days=n)] = (r.version_id, r.rank)
    expected = {}
    for n in range(40):
        day = DAY + dt.timedelta(days=n)
        for r in versions.version_as_of(dim, "code", F.lit(day), "start", "end", "cancelled", [F.col("id").desc()]).collect():
            expected[r.code, day] = (r.id, r["rank"])
    assert found == expected
    assert len(ranges) == len({(r.code, r.version_id, r.valid_to) for r in ranges})


def test_headcount_is_the_month_before_plus_what_came_less_what_went(spark, sf001):
    rows = workforce.workforce_monthly_snapshot(spark, sf001).collect()
    by_month = {(r.month, r.department): r for r in rows}
    moved = Counter()
    for r in rows:
        before = by_month.get(((r.month - dt.timedelta(days=1)).replace(day=1), r.department))
        assert r.headcount == (before.headcount if before else 0) + r.joiners + r.moved_in - r.leavers - r.moved_out
        moved[r.month] += r.moved_in - r.moved_out
    assert rows and not any(moved.values())


def test_a_gap_between_two_stays_is_a_leave_and_a_return(spark):
    def at(month):
        return dt.datetime(2024, month, 10)

    # Made-up versions: hired in January, gone from March, back in another department in May.
    rows = [(1, 1, at(1), "IT ", None), (1, 2, at(3), "IT", dt.date(2024, 3, 2)), (1, 3, at(5), None, None), (2, 1, at(6), "IT", None)]
    df = spark.createDataFrame(rows, "employee_id int, version int, valid_from timestamp, department_type string, exit_date date")
    got = {(r.month.month, r.department): tuple(r[2:]) for r in workforce.monthly_flows(df).collect()}
    assert got == {(1, "IT"): (1, 1, 0, 0, 0), (2, "IT"): (1, 0, 0, 0, 0), (3, "IT"): (0, 0, 1, 0, 0),
                   (5, None): (1, 1, 0, 0, 0), (6, None): (1, 0, 0, 0, 0), (6, "IT"): (1, 1, 0, 0, 0)}


def test_survival_counts_those_still_there_until_their_last_day(spark):
    # Made-up stays: two leave on day 5, one of four is still there on day 7, and the last one leaves.
    rows = [("IT", 5, True), ("IT", 5, True), ("IT", 7, False), ("IT", 9, True), (None, 3, False), (None, 0, True)]
    got = {(r.department, r.tenure_days): tuple(r[2:]) for r in workforce.survival(spark.createDataFrame(rows, "department string, tenure_days int, left boolean")).collect()}
    assert got == {("IT", 5): (4, 2, 0.5), ("IT", 9): (1, 1, 0.0), (None, 0): (2, 1, 0.5)}
