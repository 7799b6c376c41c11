"""Groups: a Data Vault over a community's group log and dialogs, and conversion.

The group log (who created, joined or left which group, and who invited them)
is bulk-loaded into staging with a reject table; hubs of groups and users, a
user-group link, a satellite of membership events and message links are loaded
append-only with 64-bit hash keys.  The report is join-to-post conversion: of
the users added to a group, the share who went on to post in it, for the
oldest groups or for every group.

Scale notes: hubs and links are distinct projections plus anti-joins on their
keys; the satellite is written distributed by its link key and sorted by load
date inside load-date partitions.  Conversion counts distinct (group, user)
pairs with partial aggregation, so a group holding a large share of events is
reduced on the mappers; the top-k groups are found with a bounded
``TakeOrderedAndProject`` and broadcast (k rows) into the counting joins.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.keys import hash_key
from martforge.operators.quality import orphans, require_empty
from martforge.session import warehouse_root
from martforge.sources.files import TooManyRejects, read_csv_with_rejects
from martforge.sources.tables import clustered, read_table, table_path, write_clustered
from martforge.sources.versions import extend, overwrite, read_current

MAX_EVENT_CHARS = 10
MAX_REJECTS = 1000
# Source tag written into the audit column of rows loaded from the group log file.
LOAD_SRC = "S3"
TOP_GROUPS = 10
AGE_AS_OF = "2022-07-15"
STAGE_COLS = ["group_id", "user_id", "user_id_from", "event", "event_dttm"]
STAGE_SCHEMA = ("group_id bigint, user_id bigint, user_id_from bigint, event string, event_dttm timestamp_ntz, "
                "event_date date")

HUB_GROUP_SCHEMA = "hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, load_dt timestamp_ntz, load_src string"
HUB_USER_SCHEMA = "hk_user_id bigint, user_id bigint, load_dt timestamp_ntz, load_src string"
LINK_SCHEMA = ("hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, group_id bigint, "
               "user_id bigint, load_dt timestamp_ntz, load_src string")
SAT_SCHEMA = ("hk_l_user_group_activity bigint, group_id bigint, user_id bigint, user_id_from bigint, "
              "event string, event_dt timestamp_ntz, load_dt timestamp_ntz, load_src string, load_date date")
SAT_COLS = ["hk_l_user_group_activity", "group_id", "user_id", "user_id_from", "event", "event_dt", "load_dt",
            "load_src"]
MSG_USER_SCHEMA = "hk_message_id bigint, hk_user_id bigint, message_id bigint, user_id bigint"
MSG_GROUP_SCHEMA = "hk_message_id bigint, hk_group_id bigint, message_id bigint, group_id bigint"


def _now() -> Column:
    return F.current_timestamp().cast("timestamp_ntz")


# --------------------------------------------------------------------------- staging

def event_fits(max_chars: int = MAX_EVENT_CHARS) -> Column:
    """The staging rule: ``event`` is NULL or at most ``max_chars`` characters."""
    return F.col("event").isNull() | (F.length("event") <= max_chars)


def staged_group_log(log: DataFrame) -> DataFrame:
    """Rows the staging table accepts, repeats kept."""
    return log.where(event_fits()).select(*STAGE_COLS)


def group_log_rejects(log: DataFrame) -> DataFrame:
    """Rows the staging table refuses, with the reason."""
    return log.where(~event_fits()).select(*STAGE_COLS, F.lit(f"event longer than {MAX_EVENT_CHARS}").alias(
        "reason"))


# --------------------------------------------------------------------------- hubs and links

def hub_groups(log: DataFrame, dialogs: DataFrame, load_src: str = LOAD_SRC) -> DataFrame:
    """Every group of the log or the dialogs, with its first logged event as registration."""
    ids = (log.select("group_id").unionByName(dialogs.select(F.col("message_group").alias("group_id")))
              .where(F.col("group_id").isNotNull()).distinct())
    first = log.groupBy("group_id").agg(F.min("event_dttm").alias("registration_dt"))
    return ids.join(first, "group_id", "left").select(
        hash_key("group_id").alias("hk_group_id"), "group_id", "registration_dt",
        _now().alias("load_dt"), F.lit(load_src).alias("load_src"))


def hub_users(log: DataFrame, dialogs: DataFrame, load_src: str = LOAD_SRC) -> DataFrame:
    """Every user of the log (members and inviters) or the dialogs (authors and addressees)."""
    ids = (log.select(F.col("user_id"))
              .unionByName(log.select(F.col("user_id_from").alias("user_id")))
              .unionByName(dialogs.select(F.col("message_from").alias("user_id")))
              .unionByName(dialogs.select(F.col("message_to").alias("user_id")))
              .where(F.col("user_id").isNotNull()).distinct())
    return ids.select(hash_key("user_id").alias("hk_user_id"), "user_id", _now().alias("load_dt"),
                      F.lit(load_src).alias("load_src"))


def user_group_link(staged: DataFrame, groups: DataFrame, users: DataFrame, load_src: str = LOAD_SRC) -> DataFrame:
    """Distinct (group, user) pairs of staged rows whose group and user are in the hubs."""
    pairs = staged.select("group_id", "user_id").where(
        F.col("group_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    return (pairs.join(groups.select("group_id", "hk_group_id"), "group_id")
                 .join(users.select("user_id", "hk_user_id"), "user_id")
                 .select(hash_key("hk_group_id", "hk_user_id").alias("hk_l_user_group_activity"),
                         "hk_user_id", "hk_group_id", "group_id", "user_id",
                         _now().alias("load_dt"), F.lit(load_src).alias("load_src")))


def auth_history_satellite(staged: DataFrame, links: DataFrame, load_src: str = LOAD_SRC) -> DataFrame:
    """Distinct membership events of linked (group, user) pairs, with the link key."""
    events = staged.select("group_id", "user_id", "user_id_from", "event", "event_dttm").distinct()
    return (events.join(links.select("group_id", "user_id", "hk_l_user_group_activity"), ["group_id", "user_id"])
                  .select("hk_l_user_group_activity", "group_id", "user_id", "user_id_from", "event",
                          F.col("event_dttm").alias("event_dt"), _now().alias("load_dt"),
                          F.lit(load_src).alias("load_src")))


def unlinked_events(staged: DataFrame, links: DataFrame) -> DataFrame:
    """Staged rows whose group or user is NULL or has no link: reported, never loaded."""
    return staged.join(links.select("group_id", "user_id"), ["group_id", "user_id"], "left_anti")


def user_message_link(dialogs: DataFrame) -> DataFrame:
    """Each message with a known author, keyed by message and by the author's hub key."""
    return (dialogs.where(F.col("message_from").isNotNull()).select("message_id", "message_from")
                   .dropDuplicates(["message_id"])
                   .select(hash_key("message_id").alias("hk_message_id"), hash_key("message_from").alias("hk_user_id"),
                           "message_id", F.col("message_from").alias("user_id")))


def group_dialog_link(dialogs: DataFrame) -> DataFrame:
    """Each group message, keyed by message and by the group's hub key."""
    return (dialogs.where(F.col("message_group").isNotNull()).select("message_id", "message_group")
                   .dropDuplicates(["message_id"])
                   .select(hash_key("message_id").alias("hk_message_id"),
                           hash_key("message_group").alias("hk_group_id"),
                           "message_id", F.col("message_group").alias("group_id")))


# --------------------------------------------------------------------------- reports

def is_add_event() -> Column:
    """An add event: ``event`` trimmed and lower-cased equals 'add'."""
    return F.lower(F.trim("event")) == "add"


def group_conversion(groups: DataFrame, satellite: DataFrame, dialogs: DataFrame,
                     k: int | None = TOP_GROUPS) -> DataFrame:
    """Share of added users who posted in the group, highest first.

    With ``k``, only the ``k`` groups registered first (NULL times last, ties
    to the smaller id) are measured.  Groups without an add event are left out;
    a group without messages has NULL posters and conversion.
    """
    chosen = groups.select("hk_group_id", "group_id", "registration_dt")
    if k is not None:
        chosen = F.broadcast(chosen.orderBy(F.col("registration_dt").asc_nulls_last(), "group_id").limit(k))
    keys = chosen.select("group_id")
    added = (satellite.where(is_add_event() & F.col("user_id").isNotNull())
                      .join(keys, "group_id", "left_semi")
                      .groupBy("group_id").agg(F.count_distinct("user_id").alias("cnt_added_users")))
    posters = (dialogs.where(F.col("message_group").isNotNull())
                      .select(F.col("message_group").alias("group_id"), "message_from")
                      .join(keys, "group_id", "left_semi")
                      .groupBy("group_id")
                      .agg(F.count_distinct("message_from").alias("cnt_users_in_group_with_messages")))
    out = (chosen.join(added, "group_id").join(posters, "group_id", "left")
                 .select("hk_group_id", "group_id", F.col("cnt_added_users").cast("long"),
                         F.col("cnt_users_in_group_with_messages").cast("long"),
                         F.try_divide(F.col("cnt_users_in_group_with_messages"),
                                      F.col("cnt_added_users")).alias("group_conversion")))
    return out.orderBy(F.col("group_conversion").desc_nulls_last(), "group_id")


def age_tier(event_date: Column, as_of: str) -> tuple[Column, Column]:
    """(tier, partition start) of a date: years when 2+ calendar years old, months when 3+ months, else days."""
    ref = F.lit(as_of).cast("date")
    years = F.year(ref) - F.year(event_date)
    months = years * 12 + F.month(ref) - F.month(event_date)
    tier = (F.when(event_date.isNull(), F.lit("none")).when(years >= 2, F.lit("year"))
             .when(months >= 3, F.lit("month")).otherwise(F.lit("day")))
    start = (F.when(years >= 2, F.trunc(event_date, "year")).when(months >= 3, F.trunc(event_date, "month"))
              .otherwise(event_date))
    return tier, start


def auth_history_age_tiers(satellite: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    """Satellite rows per storage tier and partition start."""
    tier, start = age_tier(F.to_date("event_dt"), as_of)
    return (satellite.select(tier.alias("tier"), start.alias("partition_start"))
                     .groupBy("tier", "partition_start").agg(F.count(F.lit(1)).alias("rows")))


def vault_integrity_checks(groups: DataFrame, users: DataFrame, links: DataFrame, satellite: DataFrame) -> DataFrame:
    """One row per broken key rule of the vault; empty when the vault is sound."""
    def shared(df, hk, natural, table):
        return (df.groupBy(hk).agg(F.count_distinct(natural).alias("n"), F.count(F.lit(1)).alias("rows"))
                  .where(F.col("n") > 1)
                  .select(F.lit("hub_key_repeated").alias("check_name"), F.lit(table).alias("table_name"),
                          F.col(hk).alias("hash_key"), "rows"))

    def dangling(child, key, parent, parent_key, check, table):
        return (orphans(child, parent, key, parent_key).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                        F.col(key).alias("hash_key"), "rows"))

    repeated_link = (links.groupBy("hk_l_user_group_activity").agg(F.count(F.lit(1)).alias("rows"))
                          .where(F.col("rows") > 1)
                          .select(F.lit("link_key_repeated").alias("check_name"),
                                  F.lit("user_group_link").alias("table_name"),
                                  F.col("hk_l_user_group_activity").alias("hash_key"), "rows"))
    parts = [shared(groups, "hk_group_id", "group_id", "hub_groups"),
             shared(users, "hk_user_id", "user_id", "hub_users"),
             repeated_link,
             dangling(links, "hk_user_id", users, "hk_user_id", "link_without_user", "user_group_link"),
             dangling(links, "hk_group_id", groups, "hk_group_id", "link_without_group", "user_group_link"),
             dangling(satellite, "hk_l_user_group_activity", links, "hk_l_user_group_activity",
                      "satellite_without_link", "auth_history_satellite")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", F.col("hash_key").cast("long"), F.col("rows").cast("long"))


# --------------------------------------------------------------------------- loads

class Vault:
    """Paths of the staging and vault tables under a root."""

    def __init__(self, root: str):
        self.staging = table_path(root, "staging", "group_log")
        self.rejects = table_path(root, "staging", "group_log_rejects")
        self.hub_groups = table_path(root, "dwh", "h_groups")
        self.hub_users = table_path(root, "dwh", "h_users")
        self.link = table_path(root, "dwh", "l_user_group_activity")
        self.satellite = table_path(root, "dwh", "s_auth_history")
        self.unlinked = table_path(root, "dwh", "s_auth_history_unlinked")
        self.message_users = table_path(root, "dwh", "l_user_message")
        self.message_groups = table_path(root, "dwh", "l_groups_dialogs")
        self.satellite_tiers = table_path(root, "dwh", "s_auth_history_by_age")


def load_staging(spark: SparkSession, log: DataFrame, vault: Vault,
                 max_rejects: int | None = MAX_REJECTS) -> DataFrame:
    """Bulk-load the group log into staging, rejects aside; fail before writing over the limit.

    With ``max_rejects=None`` any number of rows may be rejected.
    """
    rejects = group_log_rejects(log)
    if max_rejects is not None and (n := rejects.count()) > max_rejects:
        raise TooManyRejects(f"{n} rejected rows exceed the limit of {max_rejects}")
    overwrite(rejects, vault.rejects)
    staged = staged_group_log(log).withColumn("event_date", F.to_date("event_dttm"))
    return write_clustered(staged, vault.staging, "group_id", ["event_dttm"], ["event_date"]).select(*STAGE_COLS)


def _unseen(rows: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose ``key`` is not in ``existing``; NULLs are equal."""
    same = functools.reduce(operator.and_, [rows[c].eqNullSafe(existing[c]) for c in key])
    return rows.join(existing, same, "left_anti")


def _append_unseen(spark: SparkSession, rows: DataFrame, path: str, schema: str, key: list[str]) -> DataFrame:
    return extend(spark, path, schema, lambda existing: _unseen(rows, existing, key))


def load_message_users(spark: SparkSession, dialogs: DataFrame, vault: Vault) -> DataFrame:
    """Add the authors of new messages to their link; return the link."""
    return _append_unseen(spark, user_message_link(dialogs), vault.message_users, MSG_USER_SCHEMA, ["message_id"])


def load_message_groups(spark: SparkSession, dialogs: DataFrame, vault: Vault) -> DataFrame:
    """Add the groups of new group messages to their link; return the link."""
    return _append_unseen(spark, group_dialog_link(dialogs), vault.message_groups, MSG_GROUP_SCHEMA, ["message_id"])


def load_vault(spark: SparkSession, log: DataFrame, dialogs: DataFrame, vault: Vault) -> None:
    """Stage the log and load hubs, links and the satellite, append-only.

    Rejected log rows go to the reject table, however many there are.
    """
    staged = load_staging(spark, log, vault, max_rejects=None)
    groups = _append_unseen(spark, hub_groups(log, dialogs), vault.hub_groups, HUB_GROUP_SCHEMA, ["group_id"])
    users = _append_unseen(spark, hub_users(log, dialogs), vault.hub_users, HUB_USER_SCHEMA, ["user_id"])
    links = _append_unseen(spark, user_group_link(staged, groups, users), vault.link, LINK_SCHEMA,
                           ["group_id", "user_id"])
    require_empty(links.groupBy("hk_l_user_group_activity").count().where("count > 1"), "repeated link key")
    overwrite(unlinked_events(staged, links), vault.unlinked)
    events = auth_history_satellite(staged, links).withColumn("load_date", F.to_date("load_dt"))
    extend(spark, vault.satellite, SAT_SCHEMA, lambda existing: clustered(
        _unseen(events, existing, ["group_id", "user_id", "user_id_from", "event", "event_dt"]),
        "hk_l_user_group_activity", ["load_dt"], ["load_date"]), ["load_date"])
    load_message_users(spark, dialogs, vault)
    load_message_groups(spark, dialogs, vault)


GROUP_LOG_CSV_SCHEMA = ("group_id bigint, user_id bigint, user_id_from bigint, event string, "
                        "event_dttm timestamp_ntz")


def group_vault_job_from_csv(spark: SparkSession, csv_path: str, dialogs: DataFrame, root: str,
                             max_rejects: int = MAX_REJECTS, k: int = TOP_GROUPS) -> DataFrame:
    """The group job over a CSV export of the group log (any Hadoop path).

    Rows that do not parse or whose event is too long are written to the
    reject table with their reason; more than ``max_rejects`` of them stop the
    job before anything is written.  The accepted rows then load the vault.
    """
    schema = spark.createDataFrame([], GROUP_LOG_CSV_SCHEMA).schema
    good, rejects = read_csv_with_rejects(spark, csv_path, schema, max_rejects,
                                          checks={f"event longer than {MAX_EVENT_CHARS}": event_fits()})
    vault = Vault(root)
    overwrite(rejects, vault.rejects + "_file")
    return group_vault_job(spark, good, dialogs, root, k)


def satellite(spark: SparkSession, vault: Vault) -> DataFrame:
    """The membership-event satellite of ``vault`` (empty before the first load)."""
    return read_current(spark, vault.satellite, SAT_SCHEMA).select(*SAT_COLS)


def group_vault_job(spark: SparkSession, log: DataFrame, dialogs: DataFrame, root: str,
                    k: int = TOP_GROUPS) -> DataFrame:
    """The group job: stage with rejects, load the vault, report conversion of the oldest groups."""
    vault = Vault(root)
    load_vault(spark, log, dialogs, vault)
    return group_conversion(read_current(spark, vault.hub_groups, HUB_GROUP_SCHEMA), satellite(spark, vault), dialogs, k)


def tier_satellite_storage(spark: SparkSession, vault: Vault, as_of: str = AGE_AS_OF) -> None:
    """Rewrite the satellite partitioned by age tier and partition start."""
    sat = satellite(spark, vault)
    tier, start = age_tier(F.to_date("event_dt"), as_of)
    write_clustered(sat.select("*", tier.alias("tier"), start.alias("partition_start")),
                    vault.satellite_tiers, "hk_l_user_group_activity", ["event_dt"], ["tier", "partition_start"])


# --------------------------------------------------------------------------- query entry points

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "group_log"), read_table(spark, folder, "group_dialogs")


def _loaded(spark: SparkSession, folder: str) -> Vault:
    vault = Vault(warehouse_root(spark, folder))
    load_vault(spark, *_inputs(spark, folder), vault)
    return vault


def run_group_log_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the group log into staging with a reject table; return accepted rows."""
    return load_staging(spark, read_table(spark, folder, "group_log"), Vault(warehouse_root(spark, folder)))


def run_hub_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault; return the group hub."""
    return read_current(spark, _loaded(spark, folder).hub_groups, HUB_GROUP_SCHEMA)


def run_hub_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault; return the user hub."""
    return read_current(spark, _loaded(spark, folder).hub_users, HUB_USER_SCHEMA)


def run_user_group_link(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault; return the user-group link."""
    return read_current(spark, _loaded(spark, folder).link, LINK_SCHEMA)


def run_auth_history_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault; return the membership-event satellite."""
    return satellite(spark, _loaded(spark, folder))


def run_user_message_link(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link from messages to their authors; return it."""
    return load_message_users(spark, read_table(spark, folder, "group_dialogs"), Vault(warehouse_root(spark, folder)))


def run_group_dialog_link(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link from group messages to their groups; return it."""
    return load_message_groups(spark, read_table(spark, folder, "group_dialogs"), Vault(warehouse_root(spark, folder)))


def run_group_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The group job: load the vault and report conversion of the ten oldest groups."""
    return group_vault_job(spark, *_inputs(spark, folder), warehouse_root(spark, folder))


def run_group_conversion_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault and report conversion of every group with an add event."""
    vault = _loaded(spark, folder)
    return group_conversion(read_current(spark, vault.hub_groups, HUB_GROUP_SCHEMA), satellite(spark, vault), read_table(spark, folder, "group_dialogs"), None)


def run_auth_history_age_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault, rewrite the satellite by age tier; return rows per tier."""
    vault = _loaded(spark, folder)
    tier_satellite_storage(spark, vault)
    return auth_history_age_tiers(satellite(spark, vault))


def run_vault_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault and return every broken key rule (empty when sound)."""
    vault = _loaded(spark, folder)
    return vault_integrity_checks(read_current(spark, vault.hub_groups, HUB_GROUP_SCHEMA),
                                  read_current(spark, vault.hub_users, HUB_USER_SCHEMA),
                                  read_current(spark, vault.link, LINK_SCHEMA), satellite(spark, vault))


def run_group_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled group job; its report is the oldest groups' conversion."""
    return run_group_conversion(spark, folder)
