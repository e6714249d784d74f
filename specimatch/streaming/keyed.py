"""Study events of a batch with their report keys (name, MRN at a moment, unit display)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import utc_bound_sql, utc_to_local_sql
from specimatch.functions.values import format_accession
from specimatch.operators.extracts import study_events
from specimatch.operators.lookups import attach_display, mrn_at_moment
from specimatch.sources.tables import LabTables


def keyed_study_events(events: DataFrame, tables: LabTables, mrn_moment: str,
                       config: StudyConfig = DEFAULT_CONFIG,
                       orders: tuple[int, ...] | None = None) -> DataFrame:
    """Events of study orders with patient_name, mrn, pt_location, family and local arrival."""
    ev = study_events(events.where("in_lab_dt_tm IS NOT NULL"), tables, config, orders)
    ev = mrn_at_moment(ev, "person_id", utc_bound_sql(mrn_moment, config.zone), tables.person_alias)
    ev = attach_display(ev, "loc_nurse_unit_cd", "pt_location", tables.code_value)
    return ev.withColumns({
        "in_lab_local": F.expr(utc_to_local_sql("in_lab_dt_tm", config.zone)),
        "accession_display": format_accession("accession_nbr"),
    })
