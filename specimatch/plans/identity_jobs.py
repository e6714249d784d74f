"""Identity resolution and specimen propensity scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import local_to_utc_sql, utc_to_local_sql
from specimatch.operators.cohort import null_safe_keys
from specimatch.operators.components import connected_components, star_edges
from specimatch.operators.lookups import mrn_periods
from specimatch.operators.pairs import band_join
from specimatch.plans.common import load_tables
from specimatch.session import Scratch
from specimatch.streaming.common import STREAM_MRN_AS_OF
from specimatch.streaming.keyed import keyed_study_events
from specimatch.streaming.matching import accession_arrivals

KEYS = ["patient_name", "mrn", "pt_location"]


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records linked transitively through shared (type, trimmed alias) identifiers."""
    t = load_tables(spark, tables_dir)
    persons = t.person.select("person_id")
    links = (
        t.person_alias.join(persons, "person_id", "left_semi")
        .select("person_id", "alias_type", F.expr("trim(alias)").alias("alias_key"))
        .where("alias_key IS NOT NULL AND alias_key <> ''")
        .distinct()
    )
    labels = connected_components(star_edges(links, ["alias_type", "alias_key"], "person_id"))
    clustered = persons.join(labels, persons["person_id"] == labels["node"], "left").select(
        "person_id", F.coalesce(F.col("label"), F.col("person_id")).alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("person_id", "cluster_id", "cluster_size")


def mrn_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's MRN over time, as the longest periods (UTC, end exclusive) with one value."""
    t = load_tables(spark, tables_dir)
    return mrn_periods(t.person_alias).join(t.person, "person_id", "left_semi")


def specimen_outcomes(spark: SparkSession, tables_dir: str, horizon_hours: int = 12,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every CBC specimen (first arrival per key and accession) and whether a micro
    order of the same key arrived within the horizon after it."""
    t = load_tables(spark, tables_dir)
    keyed = keyed_study_events(t.events, t, STREAM_MRN_AS_OF, config)
    arrivals = accession_arrivals(keyed)
    cbc = arrivals.where("family = 'cbc'").select(
        *KEYS, F.col("accession").alias("cbc_accession_nbr"), F.col("arrival_utc").alias("cbc_utc"),
        F.col("arrival").alias("cbc_in_lab"))
    micro = arrivals.where("family = 'micro'").select(
        *KEYS, F.col("accession").alias("__macc"), F.col("arrival_utc").alias("micro_utc"))
    followed = band_join(cbc, micro, KEYS, "cbc_utc", "micro_utc", horizon_hours * 3600).where(
        "micro_utc >= cbc_utc"
    ).select(*KEYS, "cbc_accession_nbr").distinct().withColumn("followed", F.lit(True))
    cols = KEYS + ["cbc_accession_nbr"]
    f = followed.select(*[F.col(c).alias(f"__f_{c}") for c in cols], "followed")
    return cbc.join(f, null_safe_keys(cols, [f"__f_{c}" for c in cols]), "left").select(
        *cols, "cbc_in_lab", F.coalesce(F.col("followed"), F.lit(False)).alias("followed")
    )


def micro_order_propensity(spark: SparkSession, tables_dir: str, horizon_hours: int = 12,
                           prior_weight: float = 20.0, config: StudyConfig = DEFAULT_CONFIG
                           ) -> DataFrame:
    """Score each CBC specimen by the chance that a micro order of its key follows it.

    The score is an empirical-Bayes rate learnt only from specimens whose horizon
    had passed before the day began: the follow-up rate of specimens of the same
    unit and arrival hour, shrunk towards the unit's rate, which is shrunk
    towards the overall rate.  The observed outcome is returned beside it for
    evaluation.
    """
    known_utc = f"({local_to_utc_sql('cbc_in_lab', config.zone)} + INTERVAL {int(horizon_hours)} HOURS)"
    epoch = F.lit("2000-01-01").cast("date")
    spec = Scratch(spark).store(specimen_outcomes(spark, tables_dir, horizon_hours, config).withColumns({
        "__day": F.datediff(F.to_date("cbc_in_lab"), epoch),
        "__known": F.datediff(F.to_date(F.expr(utc_to_local_sql(known_utc, config.zone))), epoch),
        "__hour": F.hour("cbc_in_lab"),
        "__k": F.col("followed").cast("int"),
    }))

    def prior(keys: list[str], prefix: str) -> DataFrame:
        """What was known before each day that has a specimen."""
        daily = spec.selectExpr(*keys, "inline(array(struct(__day AS day, 0 AS n, 0 AS k), "
                                       "struct(__known AS day, 1 AS n, __k AS k)))").groupBy(
            *keys, "day").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        w = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        return daily.select(*keys, F.col("day").alias("__day"),
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias(f"{prefix}_n"),
                            F.coalesce(F.sum("k").over(w), F.lit(0)).alias(f"{prefix}_k"))

    cell = prior(["pt_location", "__hour"], "cell")
    unit = prior(["pt_location"], "unit")
    overall = prior([], "all")
    scored = (
        spec.join(cell, ["pt_location", "__hour", "__day"], "left")
        .join(unit, ["pt_location", "__day"], "left")
        .join(overall, ["__day"], "left")
    )
    w = F.lit(prior_weight)
    rate_all = (F.col("all_k") + 1) / (F.col("all_n") + 2)
    rate_unit = (F.col("unit_k") + w * rate_all) / (F.col("unit_n") + w)
    score = (F.col("cell_k") + w * rate_unit) / (F.col("cell_n") + w)
    return scored.select(*KEYS, "cbc_accession_nbr", "cbc_in_lab",
                         score.cast("double").alias("score"), "followed")
