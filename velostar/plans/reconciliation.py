"""Account for every station record of every day: loaded into the fact, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.networks import NETWORKS, Network
from velostar.operators.dedup import record_hash
from velostar.operators.validity import day_checks, keep_valid_days
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.sources.feeds import read_feed

COUNTS = ["repeated", "conflicting", "without_commune", "loaded"]


def _network_counts(spark: SparkSession, root: str, network: Network, in_fact: DataFrame) -> DataFrame:
    records = read_feed(spark, root, network.feed)
    key = ["snapshot_date", network.code]
    # Equal records, told apart by a hash, first become one row with their number; the version with the
    # smallest position is the one loaded.
    versions = (
        keep_valid_days(records, network.feed)
        .groupBy(*key, *record_hash(records, [c for c in records.columns if c not in ("pos", *key)]))
        .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("copies"))
    )
    codes = versions.groupBy(*key).agg(F.min_by("copies", "pos").alias("equal"), F.sum("copies").alias("records"))
    fate = codes.withColumn("id", F.concat(F.lit(network.id_prefix), network.code)).join(
        in_fact, ["id", "snapshot_date"], "left"
    )
    per_day = fate.groupBy("snapshot_date").agg(
        F.sum(F.col("equal") - 1).alias("repeated"),
        F.sum(F.col("records") - F.col("equal")).alias("conflicting"),
        F.count_if(F.col("in_fact").isNull()).alias("without_commune"),
        F.count("in_fact").alias("loaded"),
    )
    checks = day_checks(records.select(*key), network.feed)
    return checks.join(per_day, "snapshot_date", "left").select(
        F.lit(network.name).alias("network"),
        "snapshot_date",
        "records",
        F.when(F.col("rejected"), F.col("records")).otherwise(F.lit(0)).alias("rejected"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
    )


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per network and day, how many records fall under each fate; the five counts add up to ``records``.

    ``rejected``: the day's document is rejected whole.  ``repeated`` and
    ``conflicting``: a later record of a station's code, equal to the first one
    or not.  ``without_commune``: the first record, but the fact leaves it out.
    """
    days = core.station_days(spark, root, columns=["id", "city_code", "created_date"])
    in_fact = core.attach_known_city(days, core.commune_first_seen(spark, root)).select("id", F.col("created_date").alias("snapshot_date"), F.lit(True).alias("in_fact"))
    paris, nantes = (_network_counts(spark, root, n, in_fact) for n in NETWORKS)
    return paris.unionByName(nantes)


def _fates_sql(network: str, code: str) -> str:
    return f"""
SELECT '{network}' AS network, snapshot_date, count(*) AS records,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'conflicting') AS conflicting,
       count(*) FILTER (fate = 'without_commune') AS without_commune, count(*) FILTER (fate = 'loaded') AS loaded
FROM (
  SELECT r.snapshot_date, CASE
      WHEN r.snapshot_date NOT IN (SELECT snapshot_date FROM {network}_valid) THEN 'rejected'
      WHEN r.pos <> first.pos THEN CASE WHEN r.content = first.content THEN 'repeated' ELSE 'conflicting' END
      WHEN x.station_id IS NULL THEN 'without_commune' ELSE 'loaded' END AS fate
  FROM (SELECT snapshot_date, pos, {code}, json_merge_patch(to_json(f), '{{"pos": null}}') AS content FROM {network}_feed f) r
  LEFT JOIN (SELECT snapshot_date, pos, {code}, json_merge_patch(to_json(f), '{{"pos": null}}') AS content
             FROM {network}_first f) first USING (snapshot_date, {code})
  LEFT JOIN fact x ON x.station_id = '{network}-' || r.{code} AND x.created_date = r.snapshot_date)
GROUP BY snapshot_date"""


LOAD_RECONCILIATION_SQL = (
    f"WITH {CORE_CTES} {_fates_sql('paris', 'stationcode')} UNION ALL {_fates_sql('nantes', 'number')}"
)
