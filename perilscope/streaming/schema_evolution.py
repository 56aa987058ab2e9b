"""Payload schemas that grow as new fields appear in ingested documents.

Bronze keeps every landed document whole, as a variant, so it holds fields before anyone knows
them.  A schema of their fields is saved beside it: each stored document adds to it once, fields
that are new (top-level or nested, also inside arrays of structs) and wider types of known ones.
Reading bronze by the saved schema then fills in a field for all documents that ever had it.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perilscope.lake import Lake, read_text, write_text
from perilscope.sources.inputs import read_input
from perilscope.sources.payloads import ALERTS, QUAKES, payload_schema


def merge_types(known: T.DataType, seen: T.DataType) -> T.DataType:
    """The type that holds the values of both; ``known`` names and orders the fields it has.

    Whole and fractional numbers make a double.  Types that have nothing in common make text.
    """
    if isinstance(known, T.StructType) and isinstance(seen, T.StructType):
        types = {f.name: f.dataType for f in known.fields}
        for field in seen.fields:
            old = types.get(field.name)
            types[field.name] = field.dataType if old is None else merge_types(old, field.dataType)
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])
    if isinstance(known, T.ArrayType) and isinstance(seen, T.ArrayType):
        return T.ArrayType(merge_types(known.elementType, seen.elementType))
    if known == seen or isinstance(seen, T.NullType):
        return known
    if isinstance(known, T.NullType):
        return seen
    if isinstance(known, T.NumericType) and isinstance(seen, T.NumericType):
        return T.LongType() if isinstance(known, T.IntegralType) and isinstance(seen, T.IntegralType) else T.DoubleType()
    return T.StringType()


def _readable(kind: T.DataType) -> T.DataType | None:
    """A type found in documents as one to read them by; None if no value of it was seen."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, _readable(f.dataType)) for f in kind.fields]
        return T.StructType([T.StructField(name, part) for name, part in fields if part]) if any(p for _, p in fields) else None
    if isinstance(kind, T.ArrayType):
        element = _readable(kind.elementType)
        return T.ArrayType(element) if element else None
    if isinstance(kind, T.NullType):
        return None
    return {"decimal": T.DoubleType(), "variant": T.StringType()}.get(kind.typeName(), kind)


def documents_schema(documents: DataFrame, column: str = "document") -> T.StructType:
    """Fields of all JSON objects in a variant column, found in one distributed pass.

    Fields that are NULL or empty everywhere are left out, as their type isn't known yet.
    """
    objects = documents.where(F.schema_of_variant(column).startswith("OBJECT<"))
    found = objects.agg(F.schema_of_variant_agg(column)).first()[0]
    # Field names with special characters stand in backticks and are left as they are.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    return _readable(T.StructType.fromDDL(f"document {ddl}")[0].dataType) or T.StructType([])


def read_documents(document: Column | str, schema: T.StructType) -> Column:
    """A variant document as a struct of ``schema``; fields that it lacks, or that don't fit, are NULL."""
    return (F.col(document) if isinstance(document, str) else document).try_cast(schema)


def leaf_fields(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, type) of every leaf; ``[]`` marks the elements of an array."""
    if isinstance(schema, T.StructType):
        out = []
        for field in schema.fields:
            out.extend(leaf_fields(field.dataType, f"{prefix}{field.name}" if not prefix else f"{prefix}.{field.name}"))
        return out
    if isinstance(schema, T.ArrayType) and isinstance(schema.elementType, (T.StructType, T.ArrayType)):
        return leaf_fields(schema.elementType, f"{prefix}[]")
    return [(prefix, schema.simpleString())]


def _schema_path(lake: Lake, kind: str) -> str:
    return f"{lake.root}/_schemas/{kind}.json"


def start_schema(documents: DataFrame, lake: Lake, kind: str, checkpoint: str, seed: T.StructType, trigger: dict) -> StreamingQuery:
    """Start the stream that adds the fields of newly stored documents to the saved schema of a feed.

    Its checkpoint records which documents have been looked at, however old their files are.  A
    batch that is repeated after a failure only finds fields that are already known.
    """
    spark = lake.spark
    write_text(spark, _schema_path(lake, kind), json.dumps(merge_types(saved_schema(spark, lake, kind, seed), seed).jsonValue()))

    def add(batch: DataFrame, _: int) -> None:
        grown = merge_types(saved_schema(spark, lake, kind, seed), documents_schema(batch))
        write_text(spark, _schema_path(lake, kind), json.dumps(grown.jsonValue()))

    writer = documents.select("document").writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def saved_schema(spark: SparkSession, lake: Lake, kind: str, seed: T.StructType | None = None) -> T.StructType:
    """All fields known of a feed's documents; ``seed``, or the declared ones, before any was stored."""
    saved = read_text(spark, _schema_path(lake, kind))
    return T.StructType.fromJson(json.loads(saved)) if saved else seed or payload_schema(kind)


# Fields each feed's silver tables read; everything else is discovered from the files.
DECLARED_FIELDS = {
    QUAKES: (
        "features array<struct<id: string, properties: struct<mag: double, place: string, type: string, "
        "status: string, tsunami: bigint, time: bigint>, geometry: struct<coordinates: array<double>>>>"
    ),
    ALERTS: (
        "features array<struct<properties: struct<id: string, event: string, severity: string, certainty: string, "
        "urgency: string, headline: string, areaDesc: string, geocode: struct<UGC: array<string>>, "
        "effective: string, expires: string, senderName: string>>>"
    ),
}


def payload_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of both feeds' bronze schemas after ingesting every payload.

    Starts from the fields silver reads and adds what the landed files carry.
    One row per leaf field: kind, field_path, data_type, declared (in the starting
    schema) and added (found only in the files).
    """
    from perilscope.streaming.ingest import FEEDS, land, run_bronze

    lake = Lake.fresh(spark, "payload_schema_evolution")
    landing = f"{lake.root}/landing"
    for kind, table in ((QUAKES, "quake_polls"), (ALERTS, "alert_polls")):
        land(spark, lake, landing, read_input(spark, folder, table), kind)
    seeds = {kind: T.StructType.fromDDL(ddl) for kind, ddl in DECLARED_FIELDS.items()}
    run_bronze(spark, lake, landing, tuple(FEEDS), seeds=seeds)
    rows = []
    for kind, seed in seeds.items():
        declared = dict(leaf_fields(seed))
        for path, kind_name in leaf_fields(saved_schema(spark, lake, kind)):
            rows.append((kind, path, kind_name, path in declared, path not in declared))
    schema = "kind string, field_path string, data_type string, declared boolean, added boolean"
    # The listing is schema metadata of the landed files (a few dozen fields), not data.
    return spark.createDataFrame(rows, schema)
