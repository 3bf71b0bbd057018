"""Access-log reductions and reader-dependent policies.

The access log is an ordered table of GRANT, REVOKE, ADD_MEMBER and
REMOVE_MEMBER events. Its state at any time is the latest event per grant
or per membership, which makes every question here a keyed "latest row"
or a join, with no replay loop. Principals compare in lower case.

The policies shape what a reader sees: group members are the restricted
readers. A policy is stored once, as a table function of the reader, and a
view calls it for the session user.
They shape data; they do not stop anyone from reading the base files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.changes import latest_by_key
from tierflow.operators.sequences import previous_in_order
from tierflow.sources.tables import checkpointed

GRANT_ACTIONS = ["GRANT", "REVOKE"]
MEMBER_ACTIONS = ["ADD_MEMBER", "REMOVE_MEMBER"]
GRANT_KEY = ["principal", "privilege", "object_type", "object_name"]
MEMBER_KEY = ["principal", "group_name"]

# What ALL PRIVILEGES grants on each kind of object.
ALL_PRIVILEGES = {
    "CATALOG": ["USAGE"],
    "SCHEMA": ["USAGE"],
    "TABLE": ["SELECT", "MODIFY"],
    "VIEW": ["SELECT"],
    "FUNCTION": ["EXECUTE"],
}


def _lowered(log: DataFrame) -> DataFrame:
    return log.withColumn("principal", F.lower(F.col("principal")))


def current_memberships(log: DataFrame) -> DataFrame:
    """Memberships in force: per (principal, group) the latest add or remove decides."""
    events = _lowered(log).where(F.col("action").isin(MEMBER_ACTIONS))
    latest = latest_by_key(events, MEMBER_KEY, [F.col("seq").desc()])
    return latest.where(F.col("action") == "ADD_MEMBER").select("principal", "group_name", F.col("seq").alias("since_seq"))


def current_grants(log: DataFrame) -> DataFrame:
    """Privileges in force: per (principal, privilege, object) the latest grant or revoke decides."""
    events = _lowered(log).where(F.col("action").isin(GRANT_ACTIONS))
    latest = latest_by_key(events, GRANT_KEY, [F.col("seq").desc()])
    return latest.where(F.col("action") == "GRANT").select(*GRANT_KEY, F.col("seq").alias("granted_seq"))


SEQ_RANGE = 1_000_000  # log numbers that one task scans for a key


def orphan_revokes(log: DataFrame) -> DataFrame:
    """Revokes and removals that undid nothing: no earlier event, or the latest earlier one undid it too."""
    lowered = _lowered(log)
    parts = []
    for actions, key, undo in ((GRANT_ACTIONS, GRANT_KEY, "REVOKE"), (MEMBER_ACTIONS, MEMBER_KEY, "REMOVE_MEMBER")):
        events = lowered.where(F.col("action").isin(actions)).withColumn("__key", F.struct(*key))
        flagged = previous_in_order(events, "__key", [F.col("seq").asc()], ["action"], F.floor(F.col("seq") / SEQ_RANGE), prefix="__prev_")
        parts.append(
            flagged.where((F.col("action") == undo) & (F.col("__prev_action").isNull() | (F.col("__prev_action") == undo)))
            .select("seq", "action", "principal")
        )
    return parts[0].unionByName(parts[1])


def expand_all_privileges(grants: DataFrame) -> DataFrame:
    """Replace ALL PRIVILEGES by the privileges it stands for on the object's type.

    Grants with no privilege named grant nothing and are dropped.
    """
    mapping = F.create_map(*[x for t, ps in ALL_PRIVILEGES.items() for x in (F.lit(t), F.array(*[F.lit(p) for p in ps]))])
    privileges = F.when(
        F.col("privilege") == "ALL PRIVILEGES", F.coalesce(mapping[F.col("object_type")], F.array().cast("array<string>"))
    ).otherwise(F.array(F.col("privilege")))
    return grants.where(F.col("privilege").isNotNull()).withColumn("privilege", F.explode(privileges))


ROWS_PER_TASK = 500_000  # privileges that one task lists


def privileges_through_groups(members: DataFrame, grants: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every member (`user`, `grantee`) with each privilege of its group; the members of a large group are dealt to many tasks."""
    sizes = members.groupBy("grantee").agg(F.count(F.lit(1)).alias("__m")).join(
        grants.groupBy(F.col("principal").alias("grantee")).agg(F.count(F.lit(1)).alias("__g")), "grantee")
    # As many parts as keep one part's rows in bounds, but never more than members.
    parts = F.least("__m", F.ceil(F.col("__m") * F.col("__g") / rows_per_task))
    dealt = checkpointed(sizes.select("grantee", parts.cast("int").alias("__parts")))
    tasks = dealt.agg(F.sum("__parts")).first()[0] or 1
    left = members.join(dealt, "grantee").select("user", "grantee", F.pmod(F.xxhash64("user"), "__parts").cast("int").alias("__part"))
    right = grants.withColumnRenamed("principal", "grantee").join(dealt, "grantee").withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)))
    # The number of tasks is given, since the rows before the join say nothing about those after it.
    return left.repartition(tasks, "grantee", "__part").join(right.repartition(tasks, "grantee", "__part"), ["grantee", "__part"]).select(
        "user", "object_type", "object_name", "privilege")


def effective_access(log: DataFrame) -> DataFrame:
    """Privileges each user can use: held directly or through a group, with USAGE on the containers.

    Users are lower-case principals containing '@'. An object 'c.s.o' needs
    USAGE on catalog 'c' and on schema 'c.s'; a schema 'c.s' needs USAGE on
    'c' and on itself; a catalog needs USAGE on itself.
    """
    grants = checkpointed(expand_all_privileges(current_grants(log)).select("principal", "object_type", "object_name", "privilege"))
    members = checkpointed(current_memberships(log).where(F.col("principal").contains("@")).select(
        F.col("principal").alias("user"), F.lower(F.col("group_name")).alias("grantee")
    ))

    def held(some: DataFrame) -> DataFrame:
        direct = some.where(F.col("principal").contains("@")).withColumnRenamed("principal", "user")
        return direct.unionByName(privileges_through_groups(members, some))

    usage = held(grants.where((F.col("privilege") == "USAGE") & F.col("object_type").isin("CATALOG", "SCHEMA"))).groupBy("user").agg(*[
        F.collect_set(F.when(F.col("object_type") == kind, F.col("object_name"))).alias(kind) for kind in ("CATALOG", "SCHEMA")])
    every = held(grants)
    tasks = every.count() // ROWS_PER_TASK + 1
    parts = F.split(F.col("object_name"), r"\.")
    # One user's rows stay together from here on.
    return every.repartition(tasks, "user").distinct().join(usage.repartition(tasks, "user"), "user").where(
        F.array_contains("CATALOG", parts[0]) & ((F.size(parts) < 2) | F.array_contains("SCHEMA", F.concat_ws(".", parts[0], parts[1])))
    ).select(F.col("user").alias("principal"), "object_type", "object_name", "privilege")


def access_summary(grants: DataFrame) -> DataFrame:
    """Per grantee and privilege: objects and catalogs where it is in force."""
    catalog = F.split(F.col("object_name"), r"\.")[0]
    return grants.groupBy("principal", "privilege").agg(
        F.countDistinct(F.struct("object_type", "object_name")).alias("objects"),
        F.countDistinct(catalog).alias("catalogs"),
    ).select("principal", "privilege", (~F.col("principal").contains("@")).alias("is_group"), "objects", "catalogs")


# ---------------------------------------------------------------------------
# Reader-dependent policies


def register_membership_function(spark: SparkSession, name: str, memberships_table: str) -> str:
    """Store `name(who STRING, g STRING) RETURNS BOOLEAN`: is `who` in the group now?"""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {name}(who STRING, g STRING) RETURNS BOOLEAN RETURN "
        f"EXISTS (SELECT 1 FROM {memberships_table} m WHERE m.principal = lower(who) AND m.group_name = g)"
    )
    return name


def publish_reader_view(spark: SparkSession, database: str, name: str, columns: str, query: str) -> str:
    """Store `query`, which may use `reader`, as a view that shows what the session user may see.

    The rule itself is the table function `<name>_for(reader)`; the view calls it
    for the session user. Returns the view's name.
    """
    with _current_database(spark, database):
        spark.sql(f"CREATE OR REPLACE FUNCTION {name}_for(reader STRING) RETURNS TABLE ({columns}) RETURN {query}")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_for(current_user())")
    return f"{database}.{name}"


def read_as(spark: SparkSession, view: str, reader: str | None = None) -> DataFrame:
    """A reader-dependent view as `reader` would see it; by default, as the session user does."""
    if reader is None:
        return spark.table(view)
    database, name = view.split(".")
    with _current_database(spark, database):
        return spark.sql(f"SELECT * FROM {name}_for(:reader)", args={"reader": reader})


@contextmanager
def _current_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Table functions are called without a database, so theirs has to be the current one."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)
