"""Yearly storm-event extract files: gzip CSV with a header, one file per year and revision.

Files are named ``StormEvents_details-ftp_v1.0_d<year>_c<creation date>.csv.gz``; a
year may be republished later under a newer creation date with corrected rows.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perilscope.lake import first_line, list_names

# File name pattern of the detail extracts.
EXTRACT_GLOB = "StormEvents_details-ftp_v1.0_d*_c*.csv.gz"

# Files whose first lines are read at the same time; no Spark job is needed for them.
HEADER_READERS = 16

# The creation date in a file name.
CREATED = "_c([0-9]{8})"

# Columns of a detail extract, in file order, with the types used downstream.
EXTRACT_DDL = (
    "EVENT_ID bigint, STATE string, STATE_FIPS int, CZ_FIPS int, EVENT_TYPE string, "
    "BEGIN_DATE_TIME string, END_DATE_TIME string, MAGNITUDE double, DEATHS_DIRECT int, "
    "DEATHS_INDIRECT int, INJURIES_DIRECT int, INJURIES_INDIRECT int, DAMAGE_PROPERTY string, "
    "DAMAGE_CROPS string, EPISODE_NARRATIVE string"
)
# Types of further published columns; all others are kept as text.
OTHER_DDL = "EPISODE_ID bigint"
EXTRACT_COLUMNS = [part.strip().split(" ")[0] for part in EXTRACT_DDL.split(",")]


def extract_names(spark: SparkSession, folder: str, pattern: str = EXTRACT_GLOB) -> list[str]:
    """Names of the extract files in ``folder``, in order."""
    return sorted(name for name in list_names(spark, folder) if fnmatch(name, pattern))


def read_storm_extracts(spark: SparkSession, folder: str, pattern: str = EXTRACT_GLOB,
                        names: list[str] | None = None) -> DataFrame:
    """Rows of every extract file in ``folder`` whose name matches ``pattern``, with all their columns.

    ``names`` gives the files instead.  Columns are found by the names in each file's header, so
    their order and number may differ from file to file.  The declared ones have their types and
    come first, NULL where a file lacks them or holds no such value; the others follow as text.
    Files with the same header are read together, each as one task, since gzip can't be split;
    quoted narratives may span lines.
    An empty field reads as NULL and a quoted empty field as ''.  ``source_file`` is the file's
    name.  Without any file the result has no rows.
    """
    # An empty field is NULL, a quoted empty field ("") is empty text: no field is the NUL
    # character, so it serves as the marker Spark compares fields with.
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000"}
    by_header: dict[tuple[str, ...], list[str]] = {}
    paths = [f"{folder.rstrip('/')}/{name}" for name in (extract_names(spark, folder, pattern) if names is None else names)]
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda path: first_line(spark, path), paths))
    for path, header in zip(paths, headers):
        by_header.setdefault(tuple(next(csv.reader([header]))) if header else (), []).append(path)
    types = {part.split()[0]: part.split()[1] for part in f"{EXTRACT_DDL}, {OTHER_DDL}".split(", ")}
    found = spark.createDataFrame([], f"{EXTRACT_DDL}, source_file string")
    for header, paths in by_header.items():
        if not header:
            continue
        schema = StructType([StructField(name, StringType()) for name in header])
        rows = spark.read.schema(schema).options(**options).csv(paths)
        typed = [F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in header]
        found = found.unionByName(rows.select(*typed, F.col("_metadata.file_name").alias("source_file")), True)
    others = [c for c in found.columns if c not in EXTRACT_COLUMNS and c != "source_file"]
    return found.select(*EXTRACT_COLUMNS, *[F.col(f"`{c}`") for c in others], "source_file")


def name_date(name: str) -> str:
    """The creation date of one extract file name, as ``creation_date`` has it for a column."""
    found = re.search(CREATED, name)
    return found[1] if found else ""


def creation_date(source_file: "Column | str") -> Column:
    """The ``c<yyyymmdd>`` creation date of an extract file name, as text (sorts as a date)."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(col, CREATED, 1)


def data_year(source_file: "Column | str") -> Column:
    """The ``d<yyyy>`` data year of an extract file name, as text."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(col, r"_d([0-9]{4})", 1)
