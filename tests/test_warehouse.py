import uuid

from tests.oracle import compare
from tierflow.plans.warehouse import LOADS, kpi_fact_dedup_load, tiered_load
from tierflow.sources.files import read_table
from tierflow.sources.jdbc import CatalogTarget, JdbcTarget
from tierflow.sources.tables import Warehouse


def test_tiers_through_an_embedded_jdbc_database(spark, sf001):
    # Embedded Derby lives inside this JVM: a real JDBC round trip with no server.
    url = f"jdbc:derby:memory:tiers{uuid.uuid4().hex[:8]};create=true"
    target = JdbcTarget(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert "derby" not in repr(target)
    gold = tiered_load(target, LOADS["dim_kpi"], read_table(spark, sf001, "kpi_dim"))
    assert not compare(gold, "dim_kpi_load", sf001)
    assert target.read("dim_kpi_bronze").count() == 140


def test_rerun_replaces_each_tier(spark, sf001):
    target = CatalogTarget(Warehouse.fresh(spark, "dw"))
    for _ in range(2):
        gold = tiered_load(target, LOADS["fact_hr"], read_table(spark, sf001, "hr_perf_fact"))
    assert not compare(gold, "fact_hr_load", sf001)
    assert target.warehouse.properties("fact_hr_gold")["quality"] == "gold"


def test_partitioned_jdbc_read_returns_every_row_once(spark, sf001):
    from tierflow.sources.jdbc import JdbcPartitioning, read_jdbc, write_jdbc

    url = f"jdbc:derby:memory:parts{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    kpis = read_table(spark, sf001, "kpi_dim").select("pk_kpi_id", "kpi_group")
    write_jdbc(kpis, url, "kpis", props)
    parts = read_jdbc(spark, url, "kpis", props, JdbcPartitioning("pk_kpi_id", 1000, 1140, 4))
    assert parts.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, kpis.collect()))


def test_declared_table_is_created_once(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    wh = Warehouse.fresh(spark, "t")
    schema = StructType([StructField("k", IntegerType()), StructField("v", StringType())])
    wh.create_empty("declared", schema, "silver", "a declared table")
    wh.write_batch("declared", spark.createDataFrame([(1, "a")], schema), 1)
    wh.create_empty("declared", schema, "silver", "a declared table")
    assert [tuple(r) for r in wh.read("declared").collect()] == [(1, "a")]
    assert [(f.name, f.dataType) for f in wh.read("declared").schema] == [("k", IntegerType()), ("v", StringType())]


def test_kpi_facts_keep_one_row_per_source_id(spark, tmp_path):
    rows = [("a", 1, 2, "3.9"), ("a", 1, 2, "3.9"), ("A", 1, 2, "3.9"), ("b", 9, 9, "n/a")]
    df = spark.createDataFrame(rows, "source_integration_id string, fk_kpi_id long, fk_kpi_date_id long, kpi_value string")
    df.selectExpr("*", "'2024-01-02' AS dw_created_date", "CAST(NULL AS STRING) AS dw_modified_date").write.parquet(f"{tmp_path}/kpi_fact.parquet")
    got = sorted((r.source_integration_id, r.fk_kpi_id, r.kpi_value) for r in kpi_fact_dedup_load(spark, str(tmp_path)).collect())
    assert got == [("A", 1, 3), ("a", 1, 3), ("b", 9, None)]
