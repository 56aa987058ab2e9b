"""Storm events: checks, keyed bronze load, quarantine, and the cleaned silver table.

Raw rows are the lines of the yearly extract files with their ``source_file``.  Rows
are checked by declared rules; rows without errors are upserted by EVENT_ID into
bronze (the newest file's version of an event wins) and every flagged row is appended
to quarantine with the names of its failed checks.  Silver parses times and damage
text, scores severity and drops impossible or future events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.functions import damage_total, damage_usd, severity_score, storm_time
from perilscope.functions.times import utc_month, utc_year
from perilscope.lake import Lake
from perilscope.operators.broadcast import broadcast_if_small
from perilscope.operators.checks import ERROR, WARN, Rule, apply_checks, flagged_rows, valid_rows
from perilscope.operators.latest import latest_per_key
from perilscope.operators.upsert import append_new_rows, content_hash, keyed_upsert, upsert_changes
from perilscope.sources.inputs import read_input
from perilscope.sources.storm_extracts import (
    EXTRACT_COLUMNS, creation_date, data_year, extract_names, name_date, read_storm_extracts,
)

BRONZE = ("bronze", "storm_events_bt")
QUARANTINE = ("quarantine", "storm_events_quarantined")
SILVER = ("silver", "storm_events_st")
STAGED = ("staging", "storm_events_checked")

# Time used as "now" by the registered storm jobs: the end of the feed window.
AS_OF = "2025-01-01T00:00:00Z"

# The declared storm quality rules: five errors, then three warnings.
STORM_RULES = [
    Rule(ERROR, "is_not_null_and_not_empty", "EVENT_ID"),
    Rule(ERROR, "is_not_null_and_not_empty", "STATE"),
    Rule(ERROR, "is_not_null", "BEGIN_DATE_TIME"),
    Rule(ERROR, "is_not_null_and_not_empty", "EVENT_TYPE"),
    Rule(ERROR, "is_in_range", "STATE_FIPS", min_limit=1, max_limit=99),
    Rule(WARN, "is_not_null", "CZ_FIPS"),
    Rule(WARN, "is_in_range", "MAGNITUDE", min_limit=0, max_limit=500),
    Rule(WARN, "is_in_range", "DEATHS_DIRECT", min_limit=0, max_limit=9999, filter="DEATHS_DIRECT IS NOT NULL"),
]

CONFORMED_COLUMNS = [
    ("EVENT_ID", "event_id", "bigint"),
    ("STATE", "state_name", "string"),
    ("STATE_FIPS", "state_fips", "int"),
    ("CZ_FIPS", "cz_fips", "int"),
    ("EVENT_TYPE", "event_type", "string"),
    ("BEGIN_DATE_TIME", "begin_time", None),
    ("END_DATE_TIME", "end_time", None),
    ("MAGNITUDE", "magnitude", "double"),
    ("DEATHS_DIRECT", "deaths_direct", "int"),
    ("DEATHS_INDIRECT", "deaths_indirect", "int"),
    ("INJURIES_DIRECT", "injuries_direct", "int"),
    ("INJURIES_INDIRECT", "injuries_indirect", "int"),
    ("DAMAGE_PROPERTY", "damage_property_raw", "string"),
    ("DAMAGE_CROPS", "damage_crops_raw", "string"),
    ("EPISODE_NARRATIVE", "episode_narrative", "string"),
]
SILVER_COLUMNS = [c[1] for c in CONFORMED_COLUMNS] + [
    "damage_property_usd",
    "damage_crops_usd",
    "damage_total_usd",
    "severity_score",
    "event_year",
    "event_month",
    "_ingestion_timestamp",
]


def _now(now: "str | Column | None") -> Column:
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp") if isinstance(now, str) else now


def conform_storms(raw: DataFrame, century_pivot: int | None = None) -> DataFrame:
    """The fifteen downstream columns under their silver names and types; times parsed as UTC.

    Extract columns missing from ``raw`` are left out of the result.  See
    ``storm_time`` for ``century_pivot``.
    """
    cols = []
    for source, target, kind in CONFORMED_COLUMNS:
        if source not in raw.columns:
            continue
        value = storm_time(F.col(source), century_pivot) if kind is None else F.col(source).try_cast(kind)
        cols.append(value.alias(target))
    return raw.select(*cols)


def with_damage_scores(df: DataFrame, property_text: str, crops_text: str, deaths: str, injuries: str) -> DataFrame:
    """Add damage_property_usd, damage_crops_usd, damage_total_usd and severity_score.

    One projection; generated code evaluates the shared damage expressions once.
    """
    prop, crops = damage_usd(property_text), damage_usd(crops_text)
    total = damage_total(prop, crops)
    return df.withColumns(
        {
            "damage_property_usd": prop,
            "damage_crops_usd": crops,
            "damage_total_usd": total,
            "severity_score": severity_score(deaths, injuries, total),
        }
    )


def temporal_outcome(begin: Column, end: Column, now: Column) -> Column:
    """First matching reason a row fails the time sanity filter, else 'kept'."""
    return (
        F.when(begin.isNull(), F.lit("begin_null"))
        .when(begin > now, F.lit("begin_future"))
        .when(end.isNotNull() & (end < begin), F.lit("end_before_begin"))
        .otherwise(F.lit("kept"))
    )


def silver_rows(bronze: DataFrame, now: "str | Column | None" = None, century_pivot: int | None = None,
                stamp: Column | None = None) -> DataFrame:
    """Cleaned storm rows: one per EVENT_ID (deduped before the time filters).

    ``_ingestion_timestamp`` is ``stamp`` when given, else the time of the run.
    """
    now_col = _now(now)
    events = conform_storms(bronze.dropDuplicates(["EVENT_ID"]), century_pivot)
    scored = with_damage_scores(
        events.withColumns(
            {
                "event_year": utc_year("begin_time"),
                "event_month": utc_month("begin_time"),
                "_ingestion_timestamp": stamp if stamp is not None else F.current_timestamp(),
            }
        ),
        "damage_property_raw", "damage_crops_raw", "deaths_direct", "injuries_direct",
    )
    kept = temporal_outcome(F.col("begin_time"), F.col("end_time"), now_col) == "kept"
    return scored.filter(kept).select(*[c for c in SILVER_COLUMNS if c in scored.columns])


# Ties between rows of one date that share an EVENT_ID go to the greatest values of these
# short columns, in this order, then of the narrative, other columns and the file name.
TIE_BREAK_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in ("EVENT_ID", "EPISODE_NARRATIVE")]


def newest_valid_rows(valid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per EVENT_ID among valid rows, from the file with the newest creation date.

    ``columns`` limits the columns returned (EVENT_ID is always kept).  The
    tie-break columns are short and always carried, so a narrower result picks the
    same row as the full one; only the narrative is left out of the shuffle.
    """
    columns = columns or EXTRACT_COLUMNS
    long_or_other = [c for c in columns if c != "EVENT_ID" and c not in TIE_BREAK_COLUMNS]
    order = ["__created", *TIE_BREAK_COLUMNS, *long_or_other, "source_file"]
    dated = valid.withColumn("__created", creation_date("source_file")).select("EVENT_ID", *order)
    return latest_per_key(dated, ["EVENT_ID"], order).select(*columns, "source_file")


# Parts that bronze is split into by EVENT_ID; a table keeps the number it was created with.
BRONZE_PARTS = 16


def merge_into_bronze(lake: Lake, rows: DataFrame, parts: int = BRONZE_PARTS) -> tuple[DataFrame, DataFrame]:
    """Upsert valid extract rows into bronze; returns the parts they touch as before and after.

    Only the parts that hold an EVENT_ID of ``rows`` are read and written.  A stored row and
    a loaded one compete by the same order as rows of one load, so the order in which files
    are loaded changes nothing.
    """
    part = F.pmod(F.xxhash64("EVENT_ID"), F.lit(parts)).cast("int")
    touched = [r[0] for r in rows.select(part).distinct().collect()]  # at most ``parts`` numbers
    before = lake.read_parts(*BRONZE, touched)
    if before is None:
        before = rows.sparkSession.createDataFrame([], rows.schema)
    both = before.unionByName(rows, allowMissingColumns=True)
    others = [c for c in both.columns if c not in EXTRACT_COLUMNS and c != "source_file"]
    newest = newest_valid_rows(both, [*EXTRACT_COLUMNS, *others])
    lake.commit_parts(newest.withColumn("part", part), *BRONZE, "part")
    return before, lake.read_parts(*BRONZE, touched)


def load_storm_extracts(
    lake: Lake, raw: DataFrame, rules: list[Rule] = STORM_RULES, idempotent_quarantine: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Check raw rows, upsert valid rows into bronze, append flagged rows to quarantine.

    The checked rows are staged once as Parquet: both writes read that instead of the
    unsplittable gzip input, and the staged copy cuts the lineage back to the files.
    Bronze keeps every column of every file (see ``merge_into_bronze``).
    Quarantine is a separate append.  With ``idempotent_quarantine`` a flagged row is
    appended only when no equal row is stored yet.  Returns (bronze, quarantine).
    """
    checked = lake.replace(apply_checks(raw, rules), *STAGED)
    merge_into_bronze(lake, valid_rows(checked).select(*raw.columns))
    flagged = flagged_rows(checked)
    if idempotent_quarantine and lake.exists(*QUARANTINE):
        flagged = append_new_rows(lake.read(*QUARANTINE), flagged)
    lake.append(flagged, *QUARANTINE)
    return lake.read_parts(*BRONZE), lake.read(*QUARANTINE, merge_schema=True)


LOADS = ("bronze", "storm_loads")
LOAD_COLUMNS = (
    "created date, file_count bigint, row_count bigint, flagged_count bigint, keys_inserted bigint, "
    "keys_updated bigint, keys_unchanged bigint, bronze_count bigint, files array<string>"
)


def load_changes(before: DataFrame, rows: DataFrame) -> DataFrame:
    """What the loads in ``rows``, one for each creation date, change one after another in bronze as ``before``.

    One row per ``created`` text: keys_inserted, keys_updated and keys_unchanged.  Rows stand by a
    digest of their content; whole ones are compared only where those of one event and date differ.
    """
    content = F.xxhash64(F.to_json(F.struct(*EXTRACT_COLUMNS)))
    columns = ["EVENT_ID", creation_date("source_file").alias("created"), *TIE_BREAK_COLUMNS, "EPISODE_NARRATIVE"]
    both = before.select(*columns, F.lit(True).alias("stored")).unionAll(rows.select(*columns, F.lit(False)))
    key = ["EVENT_ID", "created"]
    by_date = both.select(*key, "stored", content.alias("content")).groupBy(*key).agg(
        F.min("content").alias("content"), F.max("content").alias("other"),
        F.max(F.when(F.col("stored"), F.col("content"))).alias("was"), F.bool_and("stored").alias("only_stored"),
    )
    differing = by_date.where("content <> other").select(*key)
    compared = both.drop("stored").join(broadcast_if_small(differing), key, "left_semi")
    greatest = latest_per_key(compared, key, [*TIE_BREAK_COLUMNS, "EPISODE_NARRATIVE"]).select(*key, content.alias("greatest"))
    by_date = by_date.join(greatest, key, "left").withColumn("content", F.coalesce("greatest", "content"))
    event = Window.partitionBy("EVENT_ID")
    in_time = event.orderBy("created")
    previous = F.coalesce("was", F.lag("content").over(in_time))
    stored_on = F.max(F.when(F.col("was").isNotNull(), F.col("created"))).over(event)
    older = F.coalesce(F.col("created") < stored_on, F.lit(False))  # than the stored row, which stays
    change = F.when(older | (F.col("content") == previous), "unchanged").when(previous.isNull(), "inserted").otherwise("updated")
    changes = by_date.withColumn("change", change).where(~F.col("only_stored"))
    kinds = ("inserted", "updated", "unchanged")
    return changes.groupBy("created").agg(*[F.count_if(F.col("change") == kind).alias(f"keys_{kind}") for kind in kinds])


def load_new_extracts(lake: Lake, folder: str) -> DataFrame:
    """Load the extract files in ``folder`` that no earlier run has loaded; returns the log of all loads.

    Files of one creation date form a load, and loads count in order of date.  All that wait are
    merged into bronze at once, so a backlog costs no more than its rows.  The log has one row a
    load, with the files and what they changed; it is what tells which files are new.
    A run that failed before its loads were logged is repeated, which leaves no row twice.
    """
    spark = lake.spark
    if not lake.exists(*LOADS):
        lake.replace(spark.createDataFrame([], LOAD_COLUMNS), *LOADS)
    loaded = {name for row in lake.read(*LOADS).select("files").collect() for name in row.files}
    names = [name for name in extract_names(spark, folder) if name not in loaded]
    if not names:
        return lake.read(*LOADS)
    by_date: dict[str, list[str]] = {}
    for name in names:
        by_date.setdefault(name_date(name), []).append(name)
    raw = read_storm_extracts(spark, folder, names=names)
    checked = lake.replace(apply_checks(raw, STORM_RULES), *STAGED)
    rows = valid_rows(checked).select(*raw.columns)
    before, _ = merge_into_bronze(lake, rows)
    flagged = flagged_rows(checked)
    lake.append(append_new_rows(lake.read(*QUARANTINE) if lake.exists(*QUARANTINE) else None, flagged), *QUARANTINE)
    counts = checked.groupBy(creation_date("source_file").alias("created")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.size("_errors") + F.size("_warnings") > 0).alias("flagged_count")
    )
    loads = spark.createDataFrame(sorted(by_date.items()), "created string, files array<string>")
    log = loads.join(counts, "created", "left").join(load_changes(before, rows), "created", "left").fillna(0)
    total = lake.read_parts(*BRONZE).agg(F.count(F.lit(1)).alias("total"))
    later = F.sum("keys_inserted").over(Window.orderBy(F.desc("created"))) - F.col("keys_inserted")  # a row a load
    log = log.crossJoin(total).withColumns({"bronze_count": F.col("total") - later, "file_count": F.size("files").cast("bigint")})
    log = log.withColumn("created", F.to_date("created", "yyyyMMdd"))
    lake.append(log.select(*spark.createDataFrame([], LOAD_COLUMNS).columns), *LOADS)
    return lake.read(*LOADS)


def build_storm_silver(lake: Lake, now: "str | Column | None" = None, century_pivot: int | None = None) -> DataFrame:
    """Replace the whole silver table from current bronze, partitioned by event_year."""
    bronze = lake.read_parts(*BRONZE)
    if bronze is None:
        raise RuntimeError("storm bronze is empty; load extract files first")
    stored = lake.replace(silver_rows(bronze, now, century_pivot), *SILVER, partition_by=["event_year"])
    return stored.select(*SILVER_COLUMNS)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_storm_etl(lake: Lake, raw: DataFrame, now: "str | Column | None" = None) -> DataFrame:
    """The storm job: bronze and quarantine load, then (only after it) the silver rebuild.

    Returns (table_name, row_count) for the three tables.
    """
    bronze, quarantine = load_storm_extracts(lake, raw)
    silver = build_storm_silver(lake, now)
    return table_counts({"storm_events_bt": bronze, "storm_events_quarantined": quarantine, "storm_events_st": silver})


# Jobs over an input folder.


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "storm_details")


def storm_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failed check names of every raw row, errors and warnings apart."""
    return apply_checks(_raw(spark, folder), STORM_RULES).select("EVENT_ID", "source_file", "_errors", "_warnings")


def storm_quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row: how many checks failed, and whether it is valid, quarantined or both."""
    checked = apply_checks(_raw(spark, folder), STORM_RULES)
    errors, warnings = F.size("_errors"), F.size("_warnings")
    return checked.select(
        "EVENT_ID",
        "source_file",
        errors.cast("int").alias("error_count"),
        warnings.cast("int").alias("warning_count"),
        (errors == 0).alias("is_valid"),
        ((errors + warnings) > 0).alias("is_quarantined"),
    )


def storm_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row as the fifteen typed downstream columns."""
    return conform_storms(_raw(spark, folder))


def parse_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar value of every distinct damage text (property or crops)."""
    raw = _raw(spark, folder)
    texts = raw.select(F.col("DAMAGE_PROPERTY").alias("damage_text")).union(
        raw.select(F.col("DAMAGE_CROPS").alias("damage_text"))
    ).distinct()
    return texts.select("damage_text", damage_usd("damage_text").alias("damage_usd"))


def storm_damage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Damage in dollars and severity score of every raw row."""
    scored = with_damage_scores(_raw(spark, folder), "DAMAGE_PROPERTY", "DAMAGE_CROPS", "DEATHS_DIRECT", "INJURIES_DIRECT")
    return scored.select(
        "EVENT_ID", "source_file", "damage_property_usd", "damage_crops_usd", "damage_total_usd", "severity_score"
    )


def storm_temporal_filter(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Raw rows kept or dropped by the time filter, per reason; all four reasons listed."""
    conformed = conform_storms(_raw(spark, folder))
    outcome = temporal_outcome(F.col("begin_time"), F.col("end_time"), _now(now))
    names = ["begin_null", "begin_future", "end_before_begin", "kept"]
    counts = conformed.agg(*[F.count_if(outcome == n).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (outcome, row_count)")


def storm_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: the file holding its newest version, and how many files and rows carry it."""
    raw = _raw(spark, folder).filter(F.col("EVENT_ID").isNotNull())
    newest = F.max(F.struct(creation_date("source_file").alias("c"), F.col("source_file").alias("f")))
    return raw.groupBy("EVENT_ID").agg(
        newest["f"].alias("latest_file"),
        F.count_distinct("source_file").alias("file_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def storm_correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Events republished in several files, and whether their content changed."""
    raw = _raw(spark, folder).filter(F.col("EVENT_ID").isNotNull())
    hashed = raw.select("EVENT_ID", "source_file", content_hash(EXTRACT_COLUMNS).alias("content"))
    per_event = hashed.groupBy("EVENT_ID").agg(
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct("content").alias("versions"),
    )
    return per_event.filter(F.col("file_count") >= 2).withColumn("changed", F.col("versions") > 1)


def storm_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the republished files into a bronze table built from each year's first file.

    Target: valid rows of each year's oldest file; source: valid rows of newer files,
    newest winning.  Both tables are stored; the merge is written as a new version.
    """
    lake = Lake.fresh(spark, "storm_revision_upsert")
    raw = _raw(spark, folder)
    dates = {"__year": data_year("source_file"), "__created": creation_date("source_file")}
    valid = valid_rows(apply_checks(raw, STORM_RULES)).withColumns(dates)
    # A year's oldest file is its first one even if none of its rows is valid.
    first_files = raw.select("source_file").withColumns(dates).groupBy("__year").agg(F.min("__created").alias("__first"))
    marked = valid.join(first_files, "__year").withColumn("__is_first", F.col("__created") == F.col("__first"))
    cols = [*EXTRACT_COLUMNS, "source_file"]
    target = newest_valid_rows(marked.filter("__is_first").select(*cols))
    source = newest_valid_rows(marked.filter(~F.col("__is_first")).select(*cols))
    stored_target = lake.commit_version(target, *BRONZE)
    stored_source = lake.replace(source, "staging", "storm_events_revisions")
    merged = lake.commit_version(keyed_upsert(stored_target, stored_source, ["EVENT_ID"]), *BRONZE)
    changes = upsert_changes(stored_target, stored_source, ["EVENT_ID"], EXTRACT_COLUMNS).drop("rows_after")
    return changes.crossJoin(merged.agg(F.count(F.lit(1)).alias("rows_after")))


def storm_silver_build(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Load all extract rows into bronze, then build and store the silver table."""
    lake = Lake.fresh(spark, "storm_silver_build")
    load_storm_extracts(lake, _raw(spark, folder))
    return build_storm_silver(lake, now)


def storm_silver_partitions(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Rows per event_year partition of the stored silver table."""
    silver = storm_silver_build(spark, folder, now)
    return silver.groupBy("event_year").agg(F.count(F.lit(1)).alias("row_count"))


def storm_etl_rows(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """The storm job over the raw rows of the input folder; table sizes after one run."""
    return run_storm_etl(Lake.fresh(spark, "storm_etl"), _raw(spark, folder), now)


def idempotent_quarantine_append(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine size after loading the same extract rows twice with the idempotent append."""
    lake = Lake.fresh(spark, "idempotent_quarantine")
    raw = _raw(spark, folder)
    sizes = []
    for load_no in (1, 2):
        _, quarantine = load_storm_extracts(lake, raw, idempotent_quarantine=True)
        sizes.append(quarantine.agg(F.count(F.lit(1)).alias("quarantine_count")).select(
            F.lit(load_no).alias("load_no"), "quarantine_count"))
        # Later loads compare against what is stored now, not a lazily re-read plan.
        sizes[-1] = lake.replace(sizes[-1], "reports", f"quarantine_after_load_{load_no}")
    return sizes[0].unionByName(sizes[1])


def storm_damage_by_event_type(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Cleaned storm events per event type: count, dollar damage, direct casualties and severity.

    Ranks the kinds of storm that cost the most; each event counts once, in its
    newest revision.
    """
    needed = ["EVENT_ID", "EVENT_TYPE", "BEGIN_DATE_TIME", "END_DATE_TIME", "DEATHS_DIRECT", "INJURIES_DIRECT",
              "DAMAGE_PROPERTY", "DAMAGE_CROPS"]
    silver = silver_rows(newest_valid_rows(valid_rows(apply_checks(_raw(spark, folder), STORM_RULES)), needed), now)
    return silver.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("damage_total_usd").alias("damage_total_usd"),
        F.sum("deaths_direct").cast("bigint").alias("deaths_direct"),
        F.sum("injuries_direct").cast("bigint").alias("injuries_direct"),
        F.sum("severity_score").alias("severity_score_sum"),
    )


def storm_monthly_trend(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Cleaned storm events per event year and month: count, dollar damage and direct deaths.

    Shows the seasonal pattern of storm activity and how it changes across years;
    each event counts once, in its newest revision.
    """
    needed = ["EVENT_ID", "BEGIN_DATE_TIME", "END_DATE_TIME", "DEATHS_DIRECT", "INJURIES_DIRECT",
              "DAMAGE_PROPERTY", "DAMAGE_CROPS"]
    silver = silver_rows(newest_valid_rows(valid_rows(apply_checks(_raw(spark, folder), STORM_RULES)), needed), now)
    return silver.groupBy("event_year", "event_month").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("damage_total_usd").alias("damage_total_usd"),
        F.sum("deaths_direct").cast("bigint").alias("deaths_direct"),
    )


def version_history(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every version of each event, with the dates between which it was the published one.

    One row counts per event and creation date, picked as for a load.  A version goes on while
    the values of ``columns`` stay the same; a file without the event doesn't end it.
    ``valid_to`` is NULL for the current version.
    """
    by_date = latest_per_key(
        rows.select("EVENT_ID", F.try_to_date(creation_date("source_file"), "yyyyMMdd").alias("valid_from"),
                    F.struct(*columns).alias("content"), "source_file"),
        ["EVENT_ID", "valid_from"], ["content", "source_file"],
    )
    in_time = Window.partitionBy("EVENT_ID").orderBy("valid_from")
    position = F.row_number().over(in_time)
    same = (position > 1) & F.col("content").eqNullSafe(F.lag("content").over(in_time))
    versions = by_date.withColumn("__same", same).where(~F.col("__same"))
    return versions.select(
        "EVENT_ID", F.row_number().over(in_time).alias("version_no"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "content.*", "source_file",
    )


def storm_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Correction history of republished storm events, from all rows without errors."""
    valid = valid_rows(apply_checks(_raw(spark, folder), STORM_RULES))
    return version_history(valid, [c for c in EXTRACT_COLUMNS if c != "EVENT_ID"])
