"""Promotions: load the retail promotions file once, recode a type in place, check the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.operators.changes import update_where
from tierflow.operators.quality import ExpectationFailed, check_report
from tierflow.sources.loads import load_new_files
from tierflow.sources.tables import Warehouse

# Promotion type 2 is retired and becomes type 4.
RETIRED_TYPE = "2"
REPLACEMENT_TYPE = "4"
PROMOTION_COLUMNS = ["promotion_id", "customer_id", "promotion_type", "promotion_name", "start_date"]


def recode_promotions(wh: Warehouse, landing: str, old: str = RETIRED_TYPE, new: str = REPLACEMENT_TYPE) -> DataFrame:
    """Load new promotion files, set type `old` to `new` in the table, check, return the table.

    The table is rebuilt from all loaded lines, so a run that stopped after
    loading a file loses nothing; readers see the old version until the new one is complete.
    """
    types = {c: StringType() for c in PROMOTION_COLUMNS}
    load_new_files(wh, "promotions_bronze", landing, types, columns=PROMOTION_COLUMNS, comment="Promotion lines as landed")
    if not wh.exists("promotions_bronze"):
        raise ValueError("no promotion files have landed")
    recoded = update_where(wh.read("promotions_bronze"), F.col("promotion_type") == old, {"promotion_type": new})
    wh.replace("promotions", recoded, "silver", "Promotions with retired types recoded")
    table = wh.read("promotions")
    report = check_report(
        [
            ("table_not_empty", table.agg(F.count(F.lit(1)).alias("matched"))),
            ("recoded_rows", table.agg(F.count_if(F.col("promotion_type") == new).alias("matched"))),
            ("retired_rows_left", table.agg(F.count_if(F.col("promotion_type") == old).alias("matched"))),
        ],
        {"table_not_empty": F.col("matched") > 0, "recoded_rows": F.col("matched") > 0, "retired_rows_left": F.col("matched") == 0},
    )
    failed = {r["check"]: r["matched"] for r in report.collect() if not r["passed"]}
    if failed:
        raise ExpectationFailed(failed)
    return table
