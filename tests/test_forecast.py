import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierflow.plans import forecast


def errors(history, held_months=3):
    """Mean absolute error of the forecasts for the last months, and of repeating the last earlier value."""
    history = history.cache()
    cut = history.agg(F.add_months(F.max("month"), 1 - held_months)).first()[0]
    known = history.where(F.col("month") < F.lit(cut))
    truth = {(r.kpi_id, r.month): r.avg_value for r in history.where(F.col("month") >= F.lit(cut)).collect()}
    last = {r.kpi_id: r.v for r in known.groupBy("kpi_id").agg(F.max_by("avg_value", "month").alias("v")).collect()}
    guess = {(r.kpi_id, r.month): r.forecast for r in forecast.monthly_forecast(known).collect()}
    judged = [k for k in truth if k[0] in last and k in guess]
    assert judged and {k for k in truth if k[0] in last} <= set(guess)
    return sum(abs(truth[k] - guess[k]) for k in judged) / len(judged), sum(abs(truth[k] - last[k[0]]) for k in judged) / len(judged)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_withheld_months_are_forecast_better_than_by_the_last_value(spark, data_dir, tables):
    model, repeated = errors(forecast.kpi_history(spark, os.path.join(data_dir, tables)))
    assert model <= repeated


def test_every_kpi_has_three_finite_months(spark, sf001):
    rows = forecast.kpi_monthly_forecast(spark, sf001).collect()
    months = sorted({r.month for r in rows})
    assert len(months) == 3 and all(m.day == 1 for m in months)
    assert len(rows) == 3 * len({r.kpi_id for r in rows}) == 3 * forecast.kpi_history(spark, sf001).select("kpi_id").distinct().count()
    assert all(abs(r.forecast) < float("inf") for r in rows)


def test_forecast_equals_a_plain_computation(spark):
    # Made-up series: a drifting one with gaps, a constant one, one with a single month.
    rows = [(1, m, float(v)) for m, v in [(1, 5), (2, 9), (3, 6), (6, 12), (7, 8), (9, 14), (11, 10)]]
    rows += [(2, m, 4.0) for m in range(1, 8)] + [(3, 4, 7.0)]

    def level(kpi, until, memory):
        known = [(m, v) for k, m, v in rows if k == kpi and m <= until]
        if memory == 0:
            return known[-1][1] if known else None
        weight = [memory ** (until - m) for m, _ in known]
        return sum(w * v for w, (_, v) in zip(weight, known, strict=True)) / sum(weight) if known else None

    def error(memory):
        found = [(level(k, m - h, memory), v) for k, m, v in rows for h in (1, 2, 3)]
        return sum(abs(f - v) for f, v in found if f is not None)

    best = min(forecast.MEMORY, key=error)
    history = spark.createDataFrame([(k, dt.date(2024, m, 1), v) for k, m, v in rows] + [(4, None, 1.0), (5, dt.date(2024, 1, 1), None)],
                                    "kpi_id int, month date, avg_value double")
    got = {(r.kpi_id, r.month): r.forecast for r in forecast.monthly_forecast(history).collect()}
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert got == {(k, m): pytest.approx(level(k, 11, best)) for k in (1, 2, 3) for m in months}
    assert forecast.monthly_forecast(history.limit(0)).count() == 0
