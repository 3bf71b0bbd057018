"""Approximate and fuzzy queries checked against brute force on small tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tierflow.plans import customers, hr_reports, warehouse_reports
from tierflow.plans.hr import training_lines
from tierflow.plans.warehouse import typed
from tierflow.sources.files import read_table


def test_kpi_quantiles_within_one_percent_of_positions(spark, sf001):
    got = {r.kpi_id: r for r in warehouse_reports.kpi_value_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    for r in typed(spark, sf001, "fact_kpi").where(F.col("kpi_value").isNotNull()).select("fk_kpi_id", "kpi_value").collect():
        values[r.fk_kpi_id].append(r.kpi_value)
    assert set(got) == set(values)
    for kpi, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[kpi].readings == n
        for q, v in ((0.5, got[kpi].p50), (0.9, got[kpi].p90)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_trainees_within_five_percent(spark, sf001):
    got = {(r.training_program_name, r.month): r for r in hr_reports.distinct_trainees_approx(spark, sf001).collect()}
    lines = training_lines(read_table(spark, sf001, "training_feed")).where(F.col("employee_id").isNotNull())
    exact = defaultdict(set)
    count = defaultdict(int)
    for r in lines.select("training_program_name", F.trunc(F.to_date("processing_time"), "month").alias("m"), "employee_id").collect():
        exact[(r.training_program_name, r.m)].add(r.employee_id)
        count[(r.training_program_name, r.m)] += 1
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert got[key].lines == count[key]
        assert abs(got[key].approx_trainees - len(ids)) <= 0.05 * len(ids)


def test_fuzzy_parties_never_mix_customers_and_join_their_versions(spark, sf001):
    rows = customers.customer_fuzzy_dedup(spark, sf001).collect()
    ids_per_party = defaultdict(set)
    parties_per_id = defaultdict(set)
    for r in rows:
        if r.customer_id is not None:
            ids_per_party[r.party_id].add(r.customer_id)
            parties_per_id[r.customer_id].add(r.party_id)
    assert all(len(ids) == 1 for ids in ids_per_party.values())
    joined = sum(1 for parties in parties_per_id.values() if len(parties) == 1)
    assert joined >= 0.95 * len(parties_per_id)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.party_id] += 1
    assert all(r.party_lines == sizes[r.party_id] for r in rows)


def test_fuzzy_keys_ignore_case_accents_and_word_order(spark):
    # Names and addresses made up for the test.
    lines = spark.createDataFrame(
        [("a", 1, "Soló Kamar", "111", "Quiaexa Street 150, Aedorul"),
         ("b", 1, "KAMAR SOLO", "222", "Quiaexa St 150, Aedorul"),
         ("c", 2, "Soló Kamar", "333", "Other Road 1, Elsewhere")],
        "source_file string, customer_id int, customer_name string, postcode string, ship_to_address string",
    )
    parties = {r.source_file: r.party_id for r in customers.fuzzy_parties(lines).collect()}
    assert parties["a"] == parties["b"] != parties["c"]
