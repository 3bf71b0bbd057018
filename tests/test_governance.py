import datetime as dt

from pyspark.sql import functions as F

from tierflow.operators import governance as G

# Principals, groups and objects in these tests are made up for the test.
LOG_SCHEMA = "seq long, event_time timestamp, action string, principal string, privilege string, object_type string, object_name string, group_name string"
T = dt.datetime(2024, 1, 1)


def log(spark, rows):
    return spark.createDataFrame([(i + 1, T, *r) for i, r in enumerate(rows)], LOG_SCHEMA)


def grant(p, priv, typ, name, action="GRANT"):
    return (action, p, priv, typ, name, None)


def member(p, g, action="ADD_MEMBER"):
    return (action, p, None, None, None, g)


def test_select_without_catalog_usage_gives_no_access(spark):
    events = log(spark, [
        grant("u@x", "USAGE", "CATALOG", "c"), grant("u@x", "USAGE", "SCHEMA", "c.s"), grant("u@x", "SELECT", "TABLE", "c.s.t"),
        grant("u@x", "USAGE", "CATALOG", "c", "REVOKE"),
    ])
    assert G.effective_access(events).count() == 0
    # The SELECT grant is still in force; it is the missing catalog USAGE that blocks it.
    assert sorted(r.privilege for r in G.current_grants(events).collect()) == ["SELECT", "USAGE"]


def test_access_through_groups_and_all_privileges(spark):
    events = log(spark, [
        grant("Analysts", "USAGE", "CATALOG", "c"), grant("analysts", "USAGE", "SCHEMA", "c.s"),
        grant("ANALYSTS", "ALL PRIVILEGES", "TABLE", "c.s.t"), member("U@X", "analysts"),
        grant("analysts", "SELECT", "TABLE", "c.s.t", "REVOKE"),
    ])
    got = sorted((r.principal, r.object_name, r.privilege) for r in G.effective_access(events).collect())
    assert got == [("u@x", "c", "USAGE"), ("u@x", "c.s", "USAGE"), ("u@x", "c.s.t", "MODIFY"), ("u@x", "c.s.t", "SELECT")]


def test_a_group_inside_a_group_is_no_user(spark):
    events = log(spark, [grant("analysts", "USAGE", "CATALOG", "c"), member("interns", "analysts"), member("u@x", "analysts")])
    assert [r.principal for r in G.effective_access(events).collect()] == ["u@x"]


def test_memberships_and_orphan_revokes(spark):
    events = log(spark, [
        member("a@x", "g", "REMOVE_MEMBER"), member("a@x", "g"), member("A@X", "g"), member("b@x", "g"),
        member("b@x", "g", "REMOVE_MEMBER"), member("b@x", "g", "REMOVE_MEMBER"),
        grant("a@x", "SELECT", "TABLE", "c.s.t", "REVOKE"),
    ])
    assert sorted(tuple(r) for r in G.current_memberships(events).collect()) == [("a@x", "g", 3)]
    assert sorted(r.seq for r in G.orphan_revokes(events).collect()) == [1, 6, 7]


def _mask(text):
    if text is None:
        return None
    return "".join("X" if c.isupper() else "x" if c.islower() else "n" if c.isdigit() else c for c in text)


def _year_before_2018(text):
    import re

    t = (text or "").strip()
    return bool(re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t)) and int(float(t.split(".")[0] or "0")) < 2018


def test_members_of_a_large_group_are_dealt_to_many_tasks(spark):
    members = spark.range(200).selectExpr("concat('u', id, '@x') AS user", "'all' AS grantee")
    grants = spark.range(5).selectExpr("'all' AS principal", "'TABLE' AS object_type", "concat('c.s.t', id) AS object_name", "'SELECT' AS privilege")
    found = G.privileges_through_groups(members, grants, rows_per_task=100)
    assert found.distinct().count() == found.count() == 1000
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 3 and max(per_task) < 600
