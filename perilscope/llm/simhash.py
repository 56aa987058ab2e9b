"""Near-duplicate groups by SimHash fingerprints, found through shared blocks of bits.

A fingerprint of 64 bits is cut into ``max_distance + 2`` blocks.  Two fingerprints that
differ in at most ``max_distance`` bits agree in two blocks at least, so all close pairs meet
when fingerprints are joined on every pair of blocks; the Hamming distance then decides.
Texts with one fingerprint are one node, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from perilscope.lake import Lake
from perilscope.llm.components import connected_components
from perilscope.sources.inputs import read_input

#: Fingerprints under one block key that are compared pair by pair; larger groups take another way.
PAIRWISE = 32


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text over its word shingles, lower-cased A to Z; 0 without words.

    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@F.pandas_udf(LongType())
def fingerprint(text):
    """SimHash of each text as a signed 64-bit number; a null text has fingerprint 0."""
    import pandas as pd

    prints = np.array([simhash((t or "").encode()) for t in text], np.uint64)
    return pd.Series(prints.view(np.int64))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _block_masks(max_distance: int) -> list[int]:
    """Masks of two blocks each, for every pair of blocks."""
    blocks = max_distance + 2
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [a | b for a, b in combinations([(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])], 2)]


def close_pairs(prints: DataFrame, lake: Lake, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fp``) that are close.

    Groups of up to ``PAIRWISE`` fingerprints under a block key are compared pair by pair.
    The members of larger groups each name the 65 patterns within one bit of themselves:
    two that are at most two bits apart have one in common, and each is linked to the
    smallest of those that share it.  That takes rows in proportion to the group, not to its
    square, and loses no close pair.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
            for i, m in enumerate(_block_masks(max_distance))]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = lake.replace(keyed.join(sizes, "key"), "simhash", "met")
    few = met.where(F.col("size") <= PAIRWISE)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where("a < b")

    crowded = met.where(F.col("size") > PAIRWISE).select("fp").distinct()
    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    reached = crowded.select("fp", F.explode(near).alias("pattern"))
    # At a distance of one the pattern is itself a fingerprint, so the links go to it.
    centre = F.min("fp") if max_distance == 2 else F.max(F.when(F.col("fp") == F.col("pattern"), F.col("fp")))
    shared = reached.groupBy("pattern").agg(centre.alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    through = reached.join(shared, "pattern").select("a", F.col("fp").alias("b")).where("a <> b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.select("a", "b").unionAll(through).where(distance <= max_distance).distinct()


def near_copies(docs: DataFrame, lake: Lake, max_distance: int = 2) -> DataFrame:
    """The group of every document: ``doc_id, fp, component_id``.

    ``docs`` has ``doc_id`` and ``fp``.  Documents are in one group if a chain of
    fingerprints, each at most ``max_distance`` bits from the next, connects them;
    ``component_id`` is the smallest id of the group.  Repeated rows stay repeated.
    """
    prints = lake.replace(docs.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash", "prints")
    groups = connected_components(close_pairs(prints, lake, max_distance), lake)
    firsts = groups.join(prints, groups.node == prints.fp).select("component", "node", "first")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = firsts.join(smallest, "component").select(F.col("node").alias("fp"), "component_id")
    named = prints.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return docs.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, lake: Lake, max_distance: int = 2) -> DataFrame:
    """One document of each near-copy group, the one with the smallest id, all columns kept.

    Documents without an id are in no group and all stay; of repeated rows of one id, one stays.
    """
    prints = lake.replace(docs.select("doc_id", fingerprint("text").alias("fp")), "simhash", "fingerprints")
    groups = near_copies(prints.where("doc_id is not null"), lake, max_distance)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = docs.join(extra, "doc_id", "left_anti").select(*columns)
    repeated = prints.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(*columns).unionAll(
        kept.join(repeated, "doc_id", "left_semi").select(*columns).dropDuplicates(["doc_id"])
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document: 3-word shingles, at most 2 bits apart."""
    lake = Lake.fresh(spark, "simhash")
    docs = read_input(spark, folder, "documents").select("doc_id", fingerprint("text").alias("fp"))
    groups = near_copies(lake.replace(docs, "simhash", "fingerprints"), lake)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
