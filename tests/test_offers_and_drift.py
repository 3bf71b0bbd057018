"""Small cases of the campaign list and of the feeds' drift. All customers, promotions and lines are made up."""

import datetime as dt

from tierflow.plans.drift import monthly_drift
from tierflow.plans.offers import best_offers, open_promotions


def test_best_offer_by_audience_day_and_tie(spark):
    promotions = spark.createDataFrame([
        (1, "NY", None, "10", "2025-01-01", None), (2, None, 3, " 10.00 ", "2025-01-01", "2025-06-30"), (3, None, None, "5", "2025-06-30", None),
        (4, None, None, "90", "2025-07-01", None), (5, None, None, "90", "2025-01-01", "2025-02-30"), (6, None, None, "1000", "2025-01-01", None),
        (7, None, None, "90", None, None), (8, "NY", 3, "n/a", "2025-01-01", None),
    ], "promotion_id long, state string, loyalty_segment int, discount_percent string, first_day string, last_day string")
    customers = spark.createDataFrame([(1, "NY", 3), (2, "NY", None), (3, None, 3), (4, None, None), (5, "ny", 1)], "customer_id int, state string, loyalty_segment int")
    usable = open_promotions(promotions, "2025-06-30")
    got = {r.customer_id: (r.offers, r.promotion_id, float(r.discount)) for r in best_offers(customers, usable).collect()}
    assert got == {1: (3, 1, 10), 2: (2, 1, 10), 3: (2, 2, 10), 4: (1, 3, 5), 5: (1, 3, 5)}
    assert {tuple(r) for r in best_offers(customers, usable.limit(0)).collect()} == {(i, 0, None, None) for i in range(1, 6)}


def test_drift_runs_from_equal_shares_to_nothing_in_common(spark):
    def lines(month, *values):
        return [("f", dt.datetime(2024, month, 5), v) for v in values]

    feed = spark.createDataFrame(
        lines(1, "a", "b") + lines(2, "a", "a", "b", "b") + lines(4, None, "A ") + lines(5, None, "a"), "source_file string, arrived_at timestamp, code string")
    got = [(r.month.month, r.lines, r.null_lines, r.new_values, r.drift) for r in monthly_drift(feed).orderBy("month").collect()]
    assert got == [(1, 2, 0, 2, None), (2, 4, 0, 0, 0.0), (4, 2, 1, 1, 1.0), (5, 2, 1, 0, 0.5)]
    assert monthly_drift(feed.limit(0)).count() == 0


def test_drift_of_lines_without_an_arrival_and_of_values_that_return(spark):
    def lines(month, *values):
        return [("f", month and dt.datetime(2024, month, 5), v, None) for v in values]

    feed = spark.createDataFrame(
        lines(None, "a", "c") + lines(1, "a", "b", "b", None) + lines(2, "b") + lines(3, "a", "a", "c", None), "source_file string, arrived_at timestamp, code string, empty string")
    got = {(r.column_name, r.month.month): (r.lines, r.null_lines, r.new_values, r.drift) for r in monthly_drift(feed).collect()}
    assert got == {
        ("code", 1): (4, 1, 2, None), ("code", 2): (1, 0, 0, 0.5), ("code", 3): (4, 1, 1, 1.0),
        ("empty", 1): (4, 4, 0, None), ("empty", 2): (1, 1, 0, 0.0), ("empty", 3): (4, 4, 0, 0.0)}


def test_drift_reads_a_feed_twice_and_joins_months_without_a_shuffle(spark, workdir):
    spark.createDataFrame([("f", dt.datetime(2024, 1, 5), "a")], "source_file string, arrived_at timestamp, code string").write.parquet(f"{workdir}/feed")
    plan = monthly_drift(spark.read.parquet(f"{workdir}/feed"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # the values, and the lines of each month
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
