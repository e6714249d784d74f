"""Per-row lookups re-expressed as left joins against unique-keyed sides.

A lookup must neither add nor drop rows, so every lookup side is unique on its
key: ``code_value`` and ``long_text`` are unique by their promises,
``result_format`` holds only exact copies per pair and is de-duplicated, and
the MRN lookup is aggregated to one alias per person and moment.  The small
dictionaries are broadcast by the planner from their size statistics; the
long-text side grows with the data and is joined only for the rows at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.richtext import plain_text
from specimatch.functions.values import format_accession

_counter = [0]


def _fresh(name: str) -> str:
    _counter[0] += 1
    return f"__{name}_{_counter[0]}"


def attach_code_column(
    df: DataFrame, code_col: str, out_col: str, code_value: DataFrame, field: str = "display"
) -> DataFrame:
    """Add ``out_col`` = ``code_value.<field>`` of the row whose code equals ``code_col``.

    The code alone is the key, whatever its code set or active flag; NULL, 0
    and unknown codes give NULL.
    """
    key = _fresh("code")
    side = code_value.selectExpr(f"code_value AS {key}", f"{field} AS {out_col}")
    return df.join(side, F.expr(f"{code_col} = {key}"), "left").drop(key)


def attach_display(df: DataFrame, code_col: str, out_col: str, code_value: DataFrame) -> DataFrame:
    return attach_code_column(df, code_col, out_col, code_value, "display")


def attach_meaning(df: DataFrame, code_col: str, out_col: str, code_value: DataFrame) -> DataFrame:
    return attach_code_column(df, code_col, out_col, code_value, "cdf_meaning")


def unique_formats(result_format: DataFrame) -> DataFrame:
    """One decimals value per analyzer and assay (rows per pair are copies)."""
    return result_format.groupBy("service_resource_cd", "task_assay_cd").agg(
        F.expr("max(decimals) AS decimals")
    )


def attach_decimals(
    df: DataFrame,
    resource_col: str,
    assay_col: str,
    out_col: str,
    result_format: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Display decimals for (analyzer, assay); no row or a NULL key gives the default."""
    r, a = _fresh("res"), _fresh("assay")
    side = unique_formats(result_format).selectExpr(
        f"service_resource_cd AS {r}", f"task_assay_cd AS {a}", f"decimals AS {out_col}"
    )
    joined = df.join(side, F.expr(f"{resource_col} = {r} AND {assay_col} = {a}"), "left").drop(r, a)
    return joined.withColumn(out_col,
                             F.expr(f"coalesce({out_col}, {int(config.default_decimals)})"))


def plain_long_text(long_text: DataFrame) -> DataFrame:
    """(long_text_id, plain_text) for every narrative."""
    return long_text.select("long_text_id", plain_text("long_text").alias("plain_text"))


def join_texts(df: DataFrame, texts: DataFrame, id_col: str = "long_text_id",
               row_id: str = "perform_result_id") -> DataFrame:
    """Add the columns of ``texts`` but its ``long_text_id`` to every row; ids 0 or below have no text.

    Most rows have none, and their common id would bring them all to one task.
    They get unmatched negative keys instead, spread by ``row_id``.
    """
    key, wanted = _fresh("text"), _fresh("wanted")
    side = texts.where("long_text_id > 0").withColumnRenamed("long_text_id", key)
    spread = f"CASE WHEN {id_col} > 0 THEN {id_col} ELSE -1 - pmod(xxhash64({row_id}), 1000000) END"
    return df.withColumn(wanted, F.expr(spread)).join(side, F.expr(f"{wanted} = {key}"), "left").drop(key, wanted)


def attach_plain_text(df: DataFrame, id_col: str, out_col: str, long_text: DataFrame,
                      row_id: str = "perform_result_id") -> DataFrame:
    """Plain narrative for ``id_col``; ids 0 or below are never looked up.

    The raw text is joined first and converted after, so only the narratives
    the rows refer to are parsed, not the whole text table.
    """
    raw = _fresh("raw")
    joined = join_texts(df, long_text.selectExpr("long_text_id", f"long_text AS {raw}"), id_col, row_id)
    return joined.withColumn(out_col, plain_text(raw)).drop(raw)


def mrn_candidates(person_alias: DataFrame) -> DataFrame:
    """Alias rows that can serve as an MRN: type exactly 'MRN' and a non-NULL alias."""
    return person_alias.where("alias_type = 'MRN' AND alias IS NOT NULL").select(
        "person_id", "alias", "beg_effective_dt_tm", "end_effective_dt_tm"
    )


def valid_at(at_utc: str) -> Column:
    """Alias validity: begin <= at < end, NULL end meaning open-ended."""
    return F.expr(
        f"beg_effective_dt_tm <= {at_utc} AND "
        f"(end_effective_dt_tm IS NULL OR end_effective_dt_tm > {at_utc})"
    )


def best_alias() -> Column:
    """Latest begin wins, then the greatest alias in binary order."""
    return F.expr("max(struct(beg_effective_dt_tm, alias)).alias")


def mrn_periods(person_alias: DataFrame) -> DataFrame:
    """(person_id, mrn, valid_from, valid_to): who has which MRN when (UTC, end exclusive), without overlap.

    The value can change only where an alias begins or ends.  A person has few
    aliases, so they are gathered per person and looked up at each such moment.
    """
    known = mrn_candidates(person_alias).where(
        "end_effective_dt_tm IS NULL OR end_effective_dt_tm > beg_effective_dt_tm").groupBy("person_id").agg(F.expr(
            "collect_set(struct(beg_effective_dt_tm AS since, alias, end_effective_dt_tm AS until)) AS held"))
    moments = known.selectExpr("person_id", "held", "explode(array_distinct(concat("
                               "held.since, array_compact(held.until)))) AS valid_from")
    valued = moments.selectExpr("person_id", "valid_from", "array_max(filter(held, h -> h.since <= valid_from "
                                "AND (h.until IS NULL OR h.until > valid_from))).alias AS mrn")
    in_time = Window.partitionBy("person_id").orderBy("valid_from")
    changes = valued.withColumn("__before", F.lag("mrn").over(in_time)).where("NOT mrn <=> __before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("mrn IS NOT NULL").select(
        "person_id", "mrn", "valid_from", "valid_to")


def mrn_at(
    df: DataFrame, person_col: str, at_col: str, person_alias: DataFrame, out_col: str = "mrn"
) -> DataFrame:
    """Attach the MRN of ``person_col`` valid at the UTC moment ``at_col``.

    Periods do not overlap, so a row meets one at most and is read once.  The
    rows of a busy person may be split over tasks, each with the few periods.
    """
    p, since, until = _fresh("person"), _fresh("from"), _fresh("to")
    periods = mrn_periods(person_alias).toDF(p, out_col, since, until)
    held = F.expr(f"{person_col} = {p} AND {at_col} >= {since} AND ({until} IS NULL OR {at_col} < {until})")
    return df.join(periods, held, "left").drop(p, since, until)


def mrn_at_unique_rows(
    df: DataFrame, person_col: str, at_col: str, person_alias: DataFrame, out_col: str = "mrn"
) -> DataFrame:
    """Attach the MRN to rows that are unique in all their columns (after a distinct).

    One left join to the alias candidates and a group-by over the row's own
    columns: the rows are computed once, where resolving distinct keys and
    joining back would compute them twice.
    """
    cols = df.columns
    p = _fresh("person")
    cands = mrn_candidates(person_alias).withColumnRenamed("person_id", p)
    cond = F.expr(
        f"{person_col} = {p} AND beg_effective_dt_tm <= {at_col} AND "
        f"(end_effective_dt_tm IS NULL OR end_effective_dt_tm > {at_col})"
    )
    return df.join(cands, cond, "left").groupBy(*cols).agg(
        F.expr("max(CASE WHEN alias IS NOT NULL THEN struct(beg_effective_dt_tm, alias) END).alias")
        .alias(out_col)
    )


def mrn_at_moment(
    df: DataFrame, person_col: str, at_utc: str, person_alias: DataFrame, out_col: str = "mrn"
) -> DataFrame:
    """Attach the MRN valid at one UTC moment, an SQL constant; ``df`` is read only once."""
    p = _fresh("person")
    best = (
        mrn_candidates(person_alias).where(valid_at(at_utc))
        .groupBy(F.col("person_id").alias(p)).agg(best_alias().alias(out_col))
    )
    return df.join(best, F.expr(f"{person_col} = {p}"), "left").drop(p)


def mrn_as_of_table(person: DataFrame, person_alias: DataFrame, at_utc: str) -> DataFrame:
    """(person_id, mrn) for every person at one UTC moment."""
    best = (
        mrn_candidates(person_alias)
        .where(valid_at(at_utc))
        .groupBy("person_id")
        .agg(best_alias().alias("mrn"))
    )
    return person.select("person_id").join(best, "person_id", "left")


def attach_accession_display(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    return df.withColumn(out_col, format_accession(raw_col))
