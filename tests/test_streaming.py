"""Feed ingestion streams over landed files: restart, evolution, and equality with batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from pyspark.sql import types as T
from perilscope.plans.feeds import  gated_quakes
from perilscope.streaming.schema_evolution import merge_types

T0 = dt.datetime(2024, 7, 1, 12)


def test_merged_types_hold_the_values_of_both():
    known = T.StructType.fromDDL("a bigint, s struct<x: double>, l array<struct<y: string>>, i int, v void, o bigint")
    seen = T.StructType.fromDDL(
        "a string, s struct<x: bigint, z: string>, l array<struct<y: bigint, w: int>>, n int, i double, v boolean, o struct<p: int>"
    )
    assert merge_types(known, seen).simpleString() == (
        "struct<a:string,s:struct<x:double,z:string>,l:array<struct<y:string,w:int>>,i:double,v:boolean,o:string,n:int>"
    )


def _document(folder, name, document, age_days=0):
    """Writes a made-up payload file, if asked with an old modification time."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name}.json"
    path.write_text(document if isinstance(document, str) else json.dumps(document, indent=2))
    stamp = time.time() - age_days * 86_400
    os.utime(path, (stamp, stamp))
