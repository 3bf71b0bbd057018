import datetime as dt
import random

import pytest

from tests.oracle import duck_rows, normalized
from tierflow.plans import reference_sql
from tierflow.sources.tables import Warehouse
from tierflow.streaming.sessions import EVENTS, end_input, run_sessions

START = dt.datetime(2024, 1, 1)


def arrivals(seed):
    """Made-up events in order, except that some come up to an hour late; pauses of exactly 30 minutes are frequent."""
    pick = random.Random(seed)
    rows = [(pick.choice([1, 2, 3, None]), START + dt.timedelta(minutes=10 * pick.randint(0, 120)), pick.choice(["purchase", "click", None])) for _ in range(200)]
    return sorted(rows, key=lambda r: r[1] + dt.timedelta(minutes=pick.choice([0, 0, 30, 60]))) + [(1, None, "click")]


@pytest.mark.parametrize(("seed", "parts"), [(1, 1), (2, 7)])
def test_any_order_and_grouping_gives_the_same_sessions(spark, workdir, monkeypatch, seed, parts):
    rows, wh = arrivals(seed), Warehouse.fresh(spark, "t")
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{workdir}/all/events.parquet")
    finished = 0
    for n in range(parts):
        own = rows[len(rows) * n // parts: len(rows) * (n + 1) // parts]
        spark.createDataFrame(own, EVENTS).coalesce(1).write.parquet(f"{workdir}/landed/{n}")
        if n == 3:  # a run that stops once its sessions are stored
            whole = Warehouse.write_batch

            def stops(self, *args, whole=whole):
                whole(self, *args)
                raise InterruptedError("stopped")
            with monkeypatch.context() as patch:
                patch.setattr(Warehouse, "write_batch", stops)
                with pytest.raises(InterruptedError):
                    run_sessions(wh, f"{workdir}/landed")
        finished = run_sessions(wh, f"{workdir}/landed").count()
    assert finished > 0 or parts == 1
    end_input(wh, f"{workdir}/landed")
    got = run_sessions(wh, f"{workdir}/landed")
    files = f"read_parquet('{workdir}/all/events.parquet/*.parquet')"
    expected = duck_rows(reference_sql("user_sessions_stream").replace("FROM events", f"FROM {files}"), f"{workdir}/none")[1]
    assert normalized(got.select("user_id", "session_start", "session_end", "events", "purchases").collect()) == normalized(expected)
