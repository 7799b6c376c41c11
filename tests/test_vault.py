"""Vault loads and conversion against SQL on natural keys; hash keys by their laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans import vault
from martforge.plans.sql import reference_sql
from martforge.sources.files import TooManyRejects, read_csv_with_rejects
from martforge.sources.versions import read_current
from tests.conftest import assert_same

CASES = [("group_log_staging_load", "group_log_staging_load", None),
         ("hub_groups", "hub_group_registrations", ["group_id", "registration_dt"]),
         ("hub_users", "hub_user_ids", ["user_id"]),
         ("user_group_link", "user_group_pairs", ["group_id", "user_id"]),
         ("auth_history_satellite", "auth_history_events", ["group_id", "user_id", "user_id_from", "event",
                                                            "event_dt"]),
         ("user_message_link", "message_authors", ["message_id", "user_id"]),
         ("group_dialog_link", "message_groups", ["message_id", "group_id"]),
         ("group_conversion", "group_conversion_measures",
          ["group_id", "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion"]),
         ("group_conversion_all_groups", "group_conversion_all_measures",
          ["group_id", "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion"]),
         ("auth_history_age_tiers", "auth_history_age_tiers", None)]


@pytest.mark.parametrize("query,sql,cols", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vault_query_matches_sql(spark, request, folder, query, sql, cols):
    path = request.getfixturevalue(folder)
    df = getattr(vault, f"run_{query}")(spark, path)
    assert_same(df, path, reference_sql(sql), cols)


def _fresh_vault(spark, prefix):
    base = os.path.dirname(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    return vault.Vault(tempfile.mkdtemp(prefix=prefix, dir=base))


def test_hash_keys_and_integrity(spark, odd):
    log = spark.read.parquet(f"{odd}/group_log.parquet")
    dialogs = spark.read.parquet(f"{odd}/group_dialogs.parquet")
    v = _fresh_vault(spark, "vault-")
    vault.load_vault(spark, log, dialogs, v)
    vault.load_vault(spark, log, dialogs, v)  # a reload adds nothing
    groups, users, links = (read_current(spark, path) for path in (v.hub_groups, v.hub_users, v.link))
    sat = vault.satellite(spark, v)
    assert groups.count() == groups.select("group_id").distinct().count() == groups.select("hk_group_id").distinct().count()
    assert users.count() == users.select("hk_user_id").distinct().count()
    assert links.count() == links.select("group_id", "user_id").distinct().count()
    assert sat.count() == sat.select("group_id", "user_id", "user_id_from", "event", "event_dt").distinct().count()
    assert vault.vault_integrity_checks(groups, users, links, sat).count() == 0
    pair = links.select((F.xxhash64("hk_group_id", "hk_user_id") == F.col("hk_l_user_group_activity")).alias("ok"))
    assert pair.where(~F.col("ok")).count() == 0


def test_integrity_checks_find_dangling_keys(spark):
    groups = spark.createDataFrame([(1, 10, None, None, "S3"), (1, 11, None, None, "S3")], vault.HUB_GROUP_SCHEMA)
    users = spark.createDataFrame([(5, 50, None, "S3")], vault.HUB_USER_SCHEMA)
    links = spark.createDataFrame([(7, 6, 1, 10, 60, None, "S3"), (7, 5, 2, 12, 50, None, "S3")], vault.LINK_SCHEMA)
    sat = spark.createDataFrame([(8, 10, 50, None, "add", None, None, "S3")],
                                ", ".join(vault.SAT_SCHEMA.split(", ")[:-1]))
    got = {(r.check_name, r.hash_key) for r in vault.vault_integrity_checks(groups, users, links, sat).collect()}
    assert got == {("hub_key_repeated", 1), ("link_key_repeated", 7), ("link_without_user", 6),
                   ("link_without_group", 2), ("satellite_without_link", 8)}


def test_too_many_rejects_writes_nothing(spark, sf001):
    log = spark.read.parquet(f"{sf001}/group_log.parquet")
    bad = log.withColumn("event", F.lit("much too long an event"))
    v = _fresh_vault(spark, "rej-")
    with pytest.raises(TooManyRejects):
        vault.load_staging(spark, bad, v, max_rejects=10)
    assert not os.path.exists(v.staging.removeprefix("file:"))


def test_csv_bulk_load_with_rejects(spark, tmp_path):
    # A made-up CSV export: one unparsable row, one event that is too long.
    path = tmp_path / "group_log.csv"
    path.write_text("group_id,user_id,user_id_from,event,event_dttm\n"
                    "1,2,,add,2022-01-01 10:00:00\n"
                    "x,3,,add,2022-01-01 11:00:00\n"
                    "1,4,2,leave_forever_now,2022-01-02 10:00:00\n")
    schema = spark.createDataFrame([], "group_id bigint, user_id bigint, user_id_from bigint, event string, "
                                   "event_dttm timestamp_ntz").schema
    good, rejects = read_csv_with_rejects(spark, str(path), schema, 5,
                                          checks={"event too long": vault.event_fits()})
    assert [r.user_id for r in good.collect()] == [2]
    assert sorted(r.reason for r in rejects.collect()) == ["event too long", "unparsable"]
    with pytest.raises(TooManyRejects):
        read_csv_with_rejects(spark, str(path), schema, 1, checks={"event too long": vault.event_fits()})


def test_group_job_from_a_csv_export(spark, sf001, tmp_path):
    # A made-up export: two groups, one unparsable row and one event that is too long.
    path = tmp_path / "group_log.csv"
    path.write_text("group_id,user_id,user_id_from,event,event_dttm\n"
                    "1,10,,create,2022-01-01 10:00:00\n"
                    "1,11,10,add,2022-01-02 10:00:00\n"
                    "1,12,10,add,2022-01-02 11:00:00\n"
                    "2,13,,create,2022-01-03 10:00:00\n"
                    "oops,14,,add,2022-01-03 11:00:00\n"
                    "2,15,13,added_by_invite,2022-01-03 12:00:00\n")
    dialogs = spark.createDataFrame([(1, None, 11, None, "hi", 1), (2, None, 12, None, "hey", 1),
                                     (3, None, 99, None, "yo", 2)],
                                    "message_id long, message_ts timestamp_ntz, message_from long, message_to long, "
                                    "message string, message_group long")
    v = _fresh_vault(spark, "csv-")
    report = {r.group_id: r for r in vault.group_vault_job_from_csv(spark, str(path), dialogs, v.hub_groups.rsplit("/dwh", 1)[0]).collect()}
    assert set(report) == {1}
    assert (report[1].cnt_added_users, report[1].cnt_users_in_group_with_messages) == (2, 2)
    assert report[1].group_conversion == 1.0
    reasons = sorted(r.reason for r in read_current(spark, v.rejects + "_file").collect())
    assert reasons == ["event longer than 10", "unparsable"]
