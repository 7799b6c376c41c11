"""Shipping: normalise the wide shipment log and publish the delivery mart.

The wide log holds one row per shipment state change, repeating the shipment's
attributes and free-text descriptions on every row.  The job extracts three
lookups (country rates, vendor agreements, transfer kinds), one attribute row
per shipment and one status row per shipment, then computes per shipment the
days in transit, delay, VAT and profit.  The same mart computed straight from
the wide log is the baseline the normalised model is measured against, and a
set comparison proves the normalisation lossless.

Scale notes: the job reads the log twice, once for the distinct shipment
descriptions that all lookups and shipments come from and once for the
statuses, each with a partially aggregated shuffle; the lookups are small and are joined by the optimizer (adaptive
execution turns those joins into broadcasts at runtime from their measured
size).  Descriptions are split once per row, inside generated code.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import split_token
from martforge.functions.time import full_days_between
from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.quality import (
    orphans, repeated_keys, require_all_empty, require_empty, set_difference)
from martforge.session import pinned, warehouse_root
from martforge.sources.tables import read_table, table_path
from martforge.sources.versions import extend, overwrite

# Shipment states of the log, in lifecycle order ("recieved" is the source's spelling).
STATES = ("booked", "fulfillment", "queued", "transition", "pending", "recieved", "returned")
BOOKED, RECEIVED, RETURNED = "booked", "recieved", "returned"
FINISHED = "finished"

COUNTRY_KEY = ["shipping_country", "shipping_country_base_rate"]
TRANSFER_KEY = ["transfer_type", "transfer_model", "shipping_transfer_rate"]
AGREEMENT_COLS = ["agreementid", "agreement_number", "agreement_rate", "agreement_commission"]
INFO_COLS = ["shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
             "transfer_type_id", "shipping_country_id", "agreementid"]
MART_COLS = ["shippingid", "vendorid", "transfer_type", "full_day_at_shipping", "is_delay",
             "is_shipping_finish", "delay_day_at_shipping", "payment_amount", "vat", "profit"]

# What the log repeats on every row of a shipment.
DESCRIPTION_COLS = ["shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
                    "shipping_transfer_description", "shipping_transfer_rate", *COUNTRY_KEY,
                    "vendor_agreement_description"]

COUNTRY_SCHEMA = ("shipping_country_id bigint, shipping_country string, "
                  "shipping_country_base_rate decimal(14,3)")
TRANSFER_SCHEMA = ("transfer_type_id bigint, transfer_type string, transfer_model string, "
                   "shipping_transfer_rate decimal(14,3)")


# --------------------------------------------------------------------------- parsing

def shipment_descriptions(log: DataFrame) -> DataFrame:
    """The log without its state changes: each shipment's descriptions once.

    Lookups, agreements and shipments built from it equal those of the log.
    """
    return log.select(*DESCRIPTION_COLS).distinct()


def parsed_log(log: DataFrame) -> DataFrame:
    """The log with its descriptions split into typed tokens (runs of ':' separate)."""
    return log.select(
        "*",
        split_token("shipping_transfer_description", 1).alias("transfer_type"),
        split_token("shipping_transfer_description", 2).alias("transfer_model"),
        split_token("vendor_agreement_description", 1).cast("bigint").alias("agreementid"),
        split_token("vendor_agreement_description", 2).alias("agreement_number"),
        split_token("vendor_agreement_description", 3).cast("decimal(14,3)").alias("agreement_rate"),
        split_token("vendor_agreement_description", 4).cast("decimal(14,3)").alias("agreement_commission"),
    )


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        t = left[c].eqNullSafe(right[c])
        cond = t if cond is None else cond & t
    return cond


# --------------------------------------------------------------------------- lookups

def country_values(log: DataFrame) -> DataFrame:
    """Distinct (country, base rate) pairs; NULLs count as values."""
    return log.select(*COUNTRY_KEY).distinct()


def transfer_values(log: DataFrame) -> DataFrame:
    """Distinct (type, model, rate) transfer kinds; NULLs count as values."""
    return parsed_log(log).select(*TRANSFER_KEY).distinct()


def shipping_agreements(log: DataFrame) -> DataFrame:
    """Distinct vendor agreements parsed from non-NULL agreement descriptions."""
    return (parsed_log(log).where(F.col("vendor_agreement_description").isNotNull())
            .select(*AGREEMENT_COLS).distinct())


def new_lookup_rows(values: DataFrame, existing: DataFrame, key_cols: list[str], id_col: str) -> DataFrame | None:
    """Rows of ``values`` not yet in ``existing`` (NULLs are equal), with ids after its maximum."""
    new = values.join(existing, _null_safe(values, existing, key_cols), "left_anti")
    numbered = assign_surrogate_keys(new, existing, id_col)
    return None if numbered is None else numbered.select(id_col, *key_cols)


def _extended(existing: DataFrame, values: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    new = new_lookup_rows(values, existing, key_cols, id_col)
    return existing if new is None else existing.unionByName(new)


def shipping_country_rates(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The country lookup: existing rows plus new (country, rate) pairs with new ids."""
    existing = existing if existing is not None else log.sparkSession.createDataFrame([], COUNTRY_SCHEMA)
    return _extended(existing, country_values(log), COUNTRY_KEY, "shipping_country_id")


def shipping_transfers(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The transfer lookup: existing rows plus new (type, model, rate) kinds with new ids."""
    existing = existing if existing is not None else log.sparkSession.createDataFrame([], TRANSFER_SCHEMA)
    return _extended(existing, transfer_values(log), TRANSFER_KEY, "transfer_type_id")


# --------------------------------------------------------------------------- shipments

def shipping_info(log: DataFrame, countries: DataFrame, transfers: DataFrame,
                  agreements: DataFrame) -> DataFrame:
    """One row per distinct shipment attribute tuple, descriptions replaced by lookup keys.

    Rows whose transfer, country or agreement has no lookup row drop out; a
    missing part (type, model, rate, country or agreement id) matches nothing.
    """
    return (complete_shipments(log).join(transfers, TRANSFER_KEY).join(countries, COUNTRY_KEY)
            .join(agreements.select("agreementid"), "agreementid", "left_semi")
            .select(*INFO_COLS))


def complete_shipments(log: DataFrame) -> DataFrame:
    """Distinct shipment attribute tuples with a full transfer, country and agreement id."""
    return (parsed_log(log).dropna(subset=[*TRANSFER_KEY, *COUNTRY_KEY, "agreementid"])
            .select("shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
                    *TRANSFER_KEY, *COUNTRY_KEY, "agreementid").distinct())


def shipping_status(log: DataFrame) -> DataFrame:
    """Per shipment: latest status and state, last booking and last receipt time.

    The latest row has the greatest ``state_datetime``, ties to the greatest
    row id.  One aggregation, partially computed before the shuffle.
    """
    latest = F.max_by(F.struct("status", "state"), F.struct("state_datetime", "id"))
    return (log.groupBy("shippingid").agg(
        latest.alias("__l"),
        F.max(F.when(F.col("state") == BOOKED, F.col("state_datetime"))).alias("shipping_start_fact_datetime"),
        F.max(F.when(F.col("state") == RECEIVED, F.col("state_datetime"))).alias("shipping_end_fact_datetime"))
        .select("shippingid", "__l.status", "__l.state",
                "shipping_start_fact_datetime", "shipping_end_fact_datetime"))


def shipping_state_milestones(log: DataFrame) -> DataFrame:
    """One row per shipment with the latest time of each state as a column."""
    return (log.groupBy("shippingid").pivot("state", list(STATES))
               .agg(F.max("state_datetime")).select("shippingid", *STATES))


def _mart_measures(df: DataFrame, *carried: str) -> DataFrame:
    start, end = F.col("shipping_start_fact_datetime"), F.col("shipping_end_fact_datetime")
    plan = F.col("shipping_plan_datetime")
    finished = F.col("status") == FINISHED
    late = end > plan
    return df.select(
        "shippingid", "vendorid", "transfer_type",
        full_days_between(start, end).alias("full_day_at_shipping"),
        F.when(finished & late, 1).when(finished & ~late, 0).cast("int").alias("is_delay"),
        F.when(finished, 1).otherwise(0).cast("int").alias("is_shipping_finish"),
        F.when(late, full_days_between(plan, end)).otherwise(0).cast("int").alias("delay_day_at_shipping"),
        "payment_amount",
        (F.col("payment_amount") * (F.col("shipping_country_base_rate") + F.col("agreement_rate")
                                    + F.col("shipping_transfer_rate"))).alias("vat"),
        (F.col("payment_amount") * F.col("agreement_commission")).alias("profit"),
        *carried,
    )


def shipping_datamart(info: DataFrame, status: DataFrame, countries: DataFrame,
                      transfers: DataFrame, agreements: DataFrame) -> DataFrame:
    """Per shipment: transit days, finish and delay flags, days late, VAT and profit.

    Starts from the shipment table and joins the status and the three lookups
    on their keys.
    """
    joined = (info.join(status, "shippingid")
                  .join(transfers.select("transfer_type_id", "transfer_type", "shipping_transfer_rate"),
                        "transfer_type_id")
                  .join(countries.select("shipping_country_id", "shipping_country_base_rate"),
                        "shipping_country_id")
                  .join(agreements, "agreementid"))
    return _mart_measures(joined)


def shipping_mart_from_wide_log(log: DataFrame, status: DataFrame | None = None, *carried: str) -> DataFrame:
    """The same mart computed straight from the wide log, without writing lookups.

    Shipments are the distinct attribute tuples the shipment table holds, and
    each meets the distinct terms its agreement id has in the log, so the rows
    are exactly those of the normalised mart; rows with an incomplete
    description drop out as they do there.  ``status`` may pass statuses that
    are already computed; ``carried`` names status columns to keep.
    """
    status = status if status is not None else shipping_status(log)
    return _mart_measures(complete_shipments(log).join(shipping_agreements(log), "agreementid")
                                                 .join(status, "shippingid"), *carried)


def vendor_reliability(mart: DataFrame) -> DataFrame:
    """Per vendor of mart rows with their latest ``state``: shipments, shares late, undelivered and returned."""
    n = F.count(F.lit(1))
    return mart.groupBy("vendorid").agg(
        n.alias("shipments"),
        (F.count_if(F.col("is_delay") == 1) / n).alias("late_share"),
        (F.count_if(F.col("is_shipping_finish") == 0) / n).alias("undelivered_share"),
        (F.count_if(F.col("state") == RETURNED) / n).alias("returned_share"))


# --------------------------------------------------------------------------- checks

def shipping_lookup_conflicts(log: DataFrame) -> DataFrame:
    """Countries with several base rates and agreement ids with several terms."""
    parsed = parsed_log(log)
    countries = (log.where(F.col("shipping_country").isNotNull())
                    .groupBy("shipping_country")
                    .agg(F.count_distinct("shipping_country_base_rate").alias("variants"))
                    .where(F.col("variants") > 1)
                    .select(F.lit("country").alias("kind"), F.col("shipping_country").alias("lookup_key"),
                            "variants"))
    agreements = (parsed.where(F.col("agreementid").isNotNull())
                        .groupBy("agreementid")
                        .agg(F.count_distinct(F.struct("agreement_number", "agreement_rate",
                                                       "agreement_commission")).alias("variants"))
                        .where(F.col("variants") > 1)
                        .select(F.lit("agreement").alias("kind"),
                                F.col("agreementid").cast("string").alias("lookup_key"), "variants"))
    return countries.unionByName(agreements)


LOSSLESS_COLS = ["shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
                 "shipping_transfer_description", "shipping_transfer_rate", "shipping_country",
                 "shipping_country_base_rate", *AGREEMENT_COLS]


def shipping_lossless_check(log: DataFrame, info: DataFrame, countries: DataFrame,
                            transfers: DataFrame, agreements: DataFrame) -> DataFrame:
    """Shipment tuples found only in the wide log or only in the normalised tables."""
    wide = (parsed_log(log)
            .withColumn("shipping_transfer_description",
                        F.array_join(F.split("shipping_transfer_description", ":+"), ":"))
            .select(*LOSSLESS_COLS).distinct())
    rebuilt_desc = F.when(F.col("transfer_type").isNull() & F.col("transfer_model").isNull(),
                          F.lit(None)).otherwise(F.concat_ws(":", "transfer_type", "transfer_model"))
    normalised = (info.join(transfers, "transfer_type_id")
                      .join(countries, "shipping_country_id")
                      .join(agreements, "agreementid")
                      .withColumn("shipping_transfer_description", rebuilt_desc)
                      .select(*LOSSLESS_COLS).distinct())
    return set_difference(wide, normalised, "side", "wide_only", "normalised_only")


def check_normalised(info: DataFrame, status: DataFrame, countries: DataFrame,
                     transfers: DataFrame, agreements: DataFrame, lossless: DataFrame | None = None) -> None:
    """Key, reference and (optionally) lossless checks, run as one query before publishing."""
    # The shipment table was checked for repeated ids before it was written.
    extra = {} if lossless is None else {"normalised tables differ from the wide log": lossless}
    require_all_empty({
        **extra,
        "shippingid repeated in shipping_status": repeated_keys(status, ["shippingid"]),
        "country id repeated": repeated_keys(countries, ["shipping_country_id"]),
        "transfer id repeated": repeated_keys(transfers, ["transfer_type_id"]),
        "agreement id with several terms": repeated_keys(agreements, ["agreementid"]),
        "unknown country id": orphans(info, countries, "shipping_country_id").select("shippingid"),
        "unknown transfer id": orphans(info, transfers, "transfer_type_id").select("shippingid"),
        "unknown agreement id": orphans(info, agreements, "agreementid").select("shippingid"),
    })


# --------------------------------------------------------------------------- jobs

class ShippingTables:
    """Paths of the normalised shipping tables under a warehouse root."""

    def __init__(self, root: str):
        self.countries = table_path(root, "shipping", "shipping_country_rates")
        self.transfers = table_path(root, "shipping", "shipping_transfer")
        self.agreements = table_path(root, "shipping", "shipping_agreement")
        self.info = table_path(root, "shipping", "shipping_info")
        self.info_repeats = table_path(root, "shipping", "shipping_info_repeats")
        self.info_all = table_path(root, "shipping", "shipping_info_with_repeats")
        self.status = table_path(root, "shipping", "shipping_status")
        self.mart = table_path(root, "shipping", "shipping_datamart")


def load_lookup(spark: SparkSession, log: DataFrame, path: str, schema: str, key_cols: list[str],
                id_col: str, values: DataFrame) -> DataFrame:
    """Append unseen lookup values to the table at ``path``; existing ids never change."""
    return extend(spark, path, schema, lambda existing: new_lookup_rows(values, existing, key_cols, id_col))


def write_lookups(spark: SparkSession, log: DataFrame,
                  t: ShippingTables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Write the lookups of ``log``; return its shipments, computed once, and the three tables."""
    countries = load_lookup(spark, log, t.countries, COUNTRY_SCHEMA, COUNTRY_KEY,
                            "shipping_country_id", country_values(log))
    transfers = load_lookup(spark, log, t.transfers, TRANSFER_SCHEMA, TRANSFER_KEY,
                            "transfer_type_id", transfer_values(log))
    agreements = overwrite(shipping_agreements(log), t.agreements)
    shipments = pinned(shipping_info(log, countries, transfers, agreements))
    return shipments, countries, transfers, agreements


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipping_log")


def run_shipping_datamart(spark: SparkSession, folder: str) -> DataFrame:
    """The shipping job: normalise, check keys, references and equality with the wide log, publish the mart."""
    log = _log(spark, folder)
    t = ShippingTables(warehouse_root(spark, folder))
    described = pinned(shipment_descriptions(log))
    shipments, countries, transfers, agreements = write_lookups(spark, described, t)
    require_empty(repeated_keys(shipments, ["shippingid"]), "shippingid repeated in shipping_info")
    info = overwrite(shipments, t.info)
    status = overwrite(shipping_status(log), t.status)
    mart = pinned(shipping_datamart(info, status, countries, transfers, agreements))
    check_normalised(info, status, countries, transfers, agreements,
                     lossless=set_difference(shipping_mart_from_wide_log(described, status), mart))
    mart = overwrite(mart, t.mart)
    mart.createOrReplaceTempView("shipping_datamart")
    return mart


def run_shipping_country_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the country lookup with unseen (country, rate) pairs; return it."""
    log = _log(spark, folder)
    t = ShippingTables(warehouse_root(spark, folder))
    return load_lookup(spark, log, t.countries, COUNTRY_SCHEMA, COUNTRY_KEY,
                       "shipping_country_id", country_values(log))


def run_shipping_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the transfer lookup with unseen (type, model, rate) kinds; return it."""
    log = _log(spark, folder)
    t = ShippingTables(warehouse_root(spark, folder))
    return load_lookup(spark, log, t.transfers, TRANSFER_SCHEMA, TRANSFER_KEY,
                       "transfer_type_id", transfer_values(log))


def run_shipping_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vendor agreements parsed from the log; return them."""
    t = ShippingTables(warehouse_root(spark, folder))
    return overwrite(shipping_agreements(_log(spark, folder)), t.agreements)


def run_shipping_info(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the log, return its shipments and write them unless a shipment is repeated.

    A shipment whose attributes differ between log rows has several rows.  The
    stored table then stays as it was, and the repeated ids go to a table beside it.
    """
    t = ShippingTables(warehouse_root(spark, folder))
    shipments, *_ = write_lookups(spark, pinned(shipment_descriptions(_log(spark, folder))), t)
    repeats = overwrite(repeated_keys(shipments, ["shippingid"]), t.info_repeats).count()
    if repeats:
        warnings.warn(f"shipment table not replaced: {repeats} repeated shipments, listed in {t.info_repeats}")
    else:
        overwrite(shipments, t.info)
    return shipments


def run_shipping_status(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest status, state and fact times per shipment; return them."""
    t = ShippingTables(warehouse_root(spark, folder))
    return overwrite(shipping_status(_log(spark, folder)), t.status)


def run_shipping_mart_from_wide_log(spark: SparkSession, folder: str) -> DataFrame:
    """The shipping mart computed straight from the wide log."""
    return shipping_mart_from_wide_log(_log(spark, folder))


def write_normalised(spark: SparkSession, log: DataFrame, t: ShippingTables) -> tuple[DataFrame, ...]:
    """Store the log as five tables, repeated shipments included; return them in the mart's order."""
    shipments, countries, transfers, agreements = write_lookups(spark, pinned(shipment_descriptions(log)), t)
    return (overwrite(shipments, t.info_all), overwrite(shipping_status(log), t.status), countries, transfers,
            agreements)


def run_shipping_mart_over_normalised_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The shipping mart from the five stored tables alone, after they were written from the log."""
    return shipping_datamart(*write_normalised(spark, _log(spark, folder), ShippingTables(warehouse_root(spark, folder))))


def run_vendor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor shares over the shipping mart, computed from the wide log.

    The wide-log mart has exactly the rows of the normalised one, so the
    report needs neither the five tables nor their writes.
    """
    return vendor_reliability(shipping_mart_from_wide_log(_log(spark, folder), None, "state"))


def normalised_frames(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Shipment table and lookups built from ``log`` alone, without writing or gating."""
    countries = pinned(shipping_country_rates(log))
    transfers = pinned(shipping_transfers(log))
    agreements = shipping_agreements(log)
    info = shipping_info(log, countries, transfers, agreements)
    return info, countries, transfers, agreements


def run_shipping_lossless_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the wide log with its normalised form; empty means lossless."""
    log = _log(spark, folder)
    return shipping_lossless_check(log, *normalised_frames(log))


def run_shipping_state_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shipment with the latest time of each state."""
    return shipping_state_milestones(_log(spark, folder))


def run_shipping_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with several rates and agreement ids with several terms."""
    return shipping_lookup_conflicts(_log(spark, folder))
