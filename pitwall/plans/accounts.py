"""Login accounts derived from constructors and drivers, and the access log.

One account per constructor (`<ref>_c`) and per driver (`<ref>_d`) plus the
administrator.  Accounts are kept by login; re-deriving upserts instead of
adding rows.  No passwords are produced or stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import full_name
from pitwall.operators.following import with_next
from pitwall.operators.lineage import cut_lineage
from pitwall.plans.query import query
from pitwall.plans.uploads import upload_decisions
from pitwall.session import work_dir

ADMIN_LOGIN = "admin"
TYPE_ADMIN, TYPE_CONSTRUCTOR, TYPE_DRIVER = "Admin", "Escuderia", "Piloto"
ADMIN_LABEL = "Administrador"
ACCOUNT_COLUMNS = ("login", "account_type", "owner_ref")


def derive_accounts(spark, constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per login; when several owners derive one login the byte-smallest ref owns it."""
    admin = spark.createDataFrame([(ADMIN_LOGIN, TYPE_ADMIN, None)], "login string, account_type string, owner_ref string")
    c = constructors.select(F.concat(F.col("constructor_ref"), F.lit("_c")).alias("login"),
                            F.lit(TYPE_CONSTRUCTOR).alias("account_type"), F.col("constructor_ref").alias("owner_ref"))
    d = drivers.select(F.concat(F.col("driver_ref"), F.lit("_d")).alias("login"),
                       F.lit(TYPE_DRIVER).alias("account_type"), F.col("driver_ref").alias("owner_ref"))
    allrows = admin.unionByName(c).unionByName(d)
    best = (allrows.groupBy("login")
            .agg(F.min(F.struct(F.col("owner_ref").isNotNull().alias("o"), F.col("owner_ref").alias("r"),
                                F.col("account_type").alias("t"))).alias("__b")))
    return best.select("login", F.col("__b.t").alias("account_type"), F.col("__b.r").alias("owner_ref"))


def upsert_accounts(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts after upserting `changes` by login (a change replaces the row of its login)."""
    keep = existing.join(changes.select("login"), "login", "left_anti")
    return keep.unionByName(changes.select(*ACCOUNT_COLUMNS))


def read_account_table(spark, path: str) -> DataFrame | None:
    """The latest version of a versioned account table, or None when it does not exist yet."""
    from pyspark.errors import AnalysisException

    try:
        t = spark.read.parquet(path)
    except AnalysisException:
        return None
    latest = t.agg(F.max("version")).first()[0]
    return t.filter(F.col("version") == F.lit(latest)).drop("version")


def upsert_account_table(spark, changes: DataFrame, path: str) -> DataFrame:
    """Upsert `changes` by login into the account table at `path`; return the new version.

    Each upsert writes the whole account set as a new `version=<n>` folder and
    readers take the latest, so a failed write never leaves a half-replaced
    table and upserting the same input again yields the same rows.
    """
    current = read_account_table(spark, path)
    if current is None:
        merged, version = changes.select(*ACCOUNT_COLUMNS).dropDuplicates(["login"]), 1
    else:
        merged = upsert_accounts(current, changes)
        version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1
    merged.write.mode("overwrite").parquet(f"{path}/version={version}")
    return read_account_table(spark, path)


@query
def derived_accounts(m) -> DataFrame:
    """Seeded accounts: administrator, one per constructor and one per driver."""
    return derive_accounts(m.spark, m.constructors, m.drivers)


def login_changes(accounts: DataFrame, inserted_drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts to add or update, rejected changes with the owner that holds the login).

    Each inserted driver asks for login `<ref>_d`.  A login held by another
    owner rejects the change; one held by the same owner is updated in place.
    Refs of inserted drivers are unique, so the changes never clash with each
    other and their order does not matter.
    """
    asked = inserted_drivers.select(F.concat(F.col("driver_ref"), F.lit("_d")).alias("login"),
                                    F.lit(TYPE_DRIVER).alias("account_type"), F.col("driver_ref").alias("owner_ref"))
    held = accounts.select("login", F.struct(F.col("owner_ref").alias("ref")).alias("held"))
    asked = asked.join(held, "login", "left").withColumn(
        "__clash", F.col("held").isNotNull() & ~F.col("held.ref").eqNullSafe(F.col("owner_ref")))
    return (asked.filter(~F.col("__clash")).select(*ACCOUNT_COLUMNS),
            asked.filter("__clash").select("login", "owner_ref", F.col("held.ref").alias("held_by")))


def sync_accounts(accounts: DataFrame, inserted_drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts after the changes of `login_changes`, rejected changes)."""
    accepted, rejected = login_changes(accounts, inserted_drivers)
    return upsert_accounts(accounts, accepted), rejected


def _synchronised(m, as_of) -> tuple[DataFrame, DataFrame]:
    inserted = upload_decisions(m, as_of).filter(F.col("status") == "inserted").select("driver_ref")
    return sync_accounts(derived_accounts.build(m), inserted)


@query
def account_sync(m, as_of=None) -> DataFrame:
    """Accounts after every driver accepted from uploads got its derived login (clashes: `account_clashes`)."""
    return _synchronised(m, as_of)[0]


@query
def account_clashes(m, as_of=None) -> DataFrame:
    """Drivers accepted from uploads whose login belongs to another owner, who keeps it."""
    return _synchronised(m, as_of)[1]


@query
def accounts_by_type(m) -> DataFrame:
    """Number of accounts per type."""
    return derived_accounts.build(m).groupBy("account_type").agg(F.count("*").alias("accounts"))


@query
def account_display_names(m) -> DataFrame:
    """Display name per account: admin label, constructor name or driver full name."""
    acc = derived_accounts.build(m)
    cons = (m.constructors.groupBy("constructor_ref").agg(F.min("name").alias("__cname"))
            .withColumn("account_type", F.lit(TYPE_CONSTRUCTOR)))
    drv = (m.drivers.groupBy("driver_ref")
           .agg(F.min(full_name("given_name", "family_name")).alias("__dname"))
           .withColumn("account_type", F.lit(TYPE_DRIVER)))
    j = (acc.join(cons, (acc["owner_ref"] == cons["constructor_ref"]) & (acc["account_type"] == cons["account_type"]),
                  "left").drop(cons["account_type"])
         .join(drv, (acc["owner_ref"] == drv["driver_ref"]) & (acc["account_type"] == drv["account_type"]), "left")
         .drop(drv["account_type"]))
    name = (F.when(F.col("account_type") == TYPE_ADMIN, F.lit(ADMIN_LABEL))
            .when(F.col("account_type") == TYPE_CONSTRUCTOR, F.col("__cname"))
            .when(F.col("account_type") == TYPE_DRIVER, F.col("__dname")))
    return j.select("login", "account_type", name.alias("display_name"))


# ---------------------------------------------------------------- access log

ACTIONS = ("LOGIN", "LOGOUT")


def validate_access_events(events: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(appendable log rows, rejected rows with reason) from raw access events.

    An event names a login, an action and optionally a timestamp.  The action
    is upper-cased and trimmed and must be LOGIN or LOGOUT; the login must be
    an account; a missing timestamp becomes the processing time.
    """
    action = F.upper(F.trim("action"))
    e = (events.withColumn("action_type", action)
         .join(accounts.select("login", F.lit(True).alias("__known")), "login", "left"))
    reason = (F.when(~F.coalesce(F.col("action_type").isin(*ACTIONS), F.lit(False)), "invalid_action")
              .when(F.col("__known").isNull(), "unknown_login"))
    e = e.withColumn("reason", reason)
    ok = (e.filter(F.col("reason").isNull())
          .select("login", "action_type",
                  F.coalesce(F.col("action_timestamp"), F.localtimestamp()).alias("action_timestamp")))
    bad = e.filter(F.col("reason").isNotNull()).select("login", "action", "action_timestamp", "reason")
    return ok, bad


def append_access_log(ok: DataFrame, path: str) -> None:
    """Append validated events to the access-log table."""
    ok.write.mode("append").parquet(path)


@query
def access_log(m) -> DataFrame:
    """All access events by the log's rules: those it takes, and the others with the reason."""
    events = m.raw("access_events").dropDuplicates(["event_id"]).select(
        F.lower(F.trim("login")).alias("login"), "action", F.col("occurred_at").alias("action_timestamp"))
    taken, rejected = validate_access_events(events, derived_accounts.build(m))
    return taken.withColumn("reason", F.lit(None).cast("string")).unionByName(
        rejected.select("login", F.upper(F.trim("action")).alias("action_type"), "action_timestamp", "reason"))


def sorted_out_events(m) -> DataFrame:
    """Each access event once, with its account's type, and the reason where it fits no action (first) or no account."""
    accounts = derived_accounts.build(m).select(F.col("login").alias("__login"), "account_type")
    events = (m.raw("access_events").dropDuplicates(["event_id"])
              .select("event_id", F.lower(F.trim("login")).alias("login"),
                      F.coalesce(F.upper(F.trim("action")), F.lit("")).alias("action"),
                      F.col("occurred_at").cast("timestamp_ntz").alias("occurred_at"))
              .join(accounts, F.col("login") == F.col("__login"), "left"))
    reason = F.when(~F.col("action").isin(*ACTIONS), "action").when(F.col("__login").isNull(), "login")
    return events.withColumn("reason", reason).drop("__login")


def add_rejected_events(events: DataFrame, table: str) -> DataFrame:
    """Add the rejected ones of `sorted_out_events` to the Parquet table at `table`; return the whole table.

    Events that the table has already are not added again.
    """
    rejected = events.filter("reason is not null").select("event_id", "login", "action", "occurred_at", "reason")
    rejected.limit(0).write.mode("append").parquet(table)  # so that there is a table to read
    known = events.sparkSession.read.schema(rejected.schema).parquet(table)
    rejected.join(known.select("event_id"), "event_id", "left_anti").write.mode("append").parquet(table)
    return events.sparkSession.read.schema(rejected.schema).parquet(table)


@query
def rejected_access_events(m, table: str | None = None) -> DataFrame:
    """All access events that fit no action or account, kept in the Parquet table that `table` names.

    Without a name, a new table in the work folder is used.
    """
    return add_rejected_events(sorted_out_events(m), table or work_dir(m.spark, "rejected-access-events"))


@query
def account_sessions(m, rejected: str | None = None) -> DataFrame:
    """Sessions of every account: one row per login event, ended by a logout that follows it directly.

    Repeated events count once.  Events that fit no account or action are set
    aside, with the reason, in the table that `rejected` names (see `rejected_access_events`).
    """
    events = cut_lineage(sorted_out_events(m), "access-events")
    add_rejected_events(events, rejected or work_dir(m.spark, "rejected-access-events"))
    fitting = events.filter("reason is null").select("event_id", "login", "account_type", "action", "occurred_at")
    ends = (F.col("next.login") == F.col("login")) & (F.col("next.action") == "LOGOUT")
    return (with_next(fitting, [F.col("login"), F.col("occurred_at"), F.col("event_id")]).filter("action = 'LOGIN'")
            .select("event_id", "login", "account_type", F.col("occurred_at").alias("started_at"),
                    F.when(ends, F.col("next.occurred_at")).alias("ended_at"))
            .withColumn("seconds", F.expr("timestampdiff(SECOND, started_at, ended_at)").cast("bigint")))
