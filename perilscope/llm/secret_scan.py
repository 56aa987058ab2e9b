"""Credentials in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it.  The forest judges it by its
length, changes of character class, dictionary coverage, place in a path and neighbouring
words.  Everything is column functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.sources.inputs import read_input

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}"
#: What stands before the value of a credential: its name, and a sign that it is assigned.
CREDENTIAL_NAME = r"(?i)(token|secret|passw(or)?d|api.?key|access.?key|private.?key|credential|auth)\w*\W*$"
ASSIGNED = r"[=:]\s*[\"'`]?$"
#: Parts of words that names, paths and identifiers are made of, but random keys are not.
DICTIONARY = (
    "the|and|ing|ion|ent|est|com|www|http|data|file|name|test|user|page|view|type|list|item|main|index|image|"
    "version|release|build|example|sample|model|table|report|block|class|node|path|home|lib|src|doc|img"
)
FEATURES = ("length", "digits", "letters", "variety", "changes", "in_dictionary", "slashes", "in_path", "named", "assigned", "quoted")
#: Labelled findings of each label that the forest is grown from, at most.
SAMPLE = 20_000


def candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets of every text: ``doc_key, doc_id, start, value`` and the features.

    Every place of a value is a candidate of its own (``start``, from 0).  Null and empty texts
    have none.  ``doc_key`` is the id, or a hash of the text where it is missing.
    """
    # What stands between the values gives their places: each starts where the one before and that text end.
    places = F.aggregate(
        F.arrays_zip(
            F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("value"),
            F.split("text", CANDIDATE, -1).alias("between"),
        ),
        F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<start: int, value: string>>)").alias("found")),
        lambda so_far, part: F.struct(
            (so_far["end"] + F.length(part["between"]) + F.coalesce(F.length(part["value"]), F.lit(0))).alias("end"),
            F.when(part["value"].isNull(), so_far["found"]).otherwise(
                F.array_append(so_far["found"], F.struct((so_far["end"] + F.length(part["between"])).alias("start"), part["value"].alias("value")))
            ).alias("found"),
        ),
        lambda so_far: so_far["found"],
    )
    found = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_key"), "doc_id", "text", F.inline(places)
    )
    found = found.select(
        "doc_key", "doc_id", "start", "value",
        F.expr("substring(text, greatest(start - 39, 1), least(start, 40))").alias("before"),
        F.expr("substring(text, start + length(value) + 1, 1)").alias("after"),
    )
    length = F.length("value")
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    unknown = F.regexp_replace(F.lower("value"), DICTIONARY, "")
    features = {
        "length": length,
        "digits": F.length(F.regexp_replace("value", "[^0-9]+", "")) / length,
        "letters": F.length(F.regexp_replace("value", "[^A-Za-z]+", "")) / length,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / length,
        "changes": F.length(runs) / length,
        "in_dictionary": 1 - F.length(unknown) / length,
        "slashes": length - F.length(F.translate("value", "/", "")),
        "in_path": F.col("before").rlike(r"[/\\.@]$") | F.col("after").isin("/", "\\", ".", "@"),
        "named": F.col("before").rlike(CREDENTIAL_NAME),
        "assigned": F.col("before").rlike(ASSIGNED),
        "quoted": F.col("before").rlike("[\"'`]$"),
    }
    return found.withColumns({k: v.cast("double") for k, v in features.items()})


def with_assumed_labels(findings: DataFrame) -> DataFrame:
    """Labels for a corpus that nobody has reviewed: 1, 0, or null where the text doesn't tell.

    A value assigned to a name such as ``token`` is a secret.  Plain numbers, parts of paths and
    addresses, and values that are mostly dictionary words are none.
    """
    harmless = (F.col("letters") == 0) | (F.col("in_path") == 1) | (F.col("in_dictionary") > 0.4)
    secret = (F.col("named") == 1) & (F.col("assigned") == 1)
    return findings.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0))


def grow(labelled: DataFrame, sample: int = SAMPLE, trees: int = 20) -> RandomForestClassificationModel | None:
    """A forest from findings with a ``label``, up to ``sample`` of each; None without both labels.

    They are taken in the order of a hash of their value.  Copies of a finding count once, so
    a value that stands in many texts doesn't crowd out the others.
    """
    known = labelled.where("label is not null").select("value", "label", *FEATURES).distinct()
    harmless, secret = (
        known.where(F.col("label") == label).orderBy(F.xxhash64("value"), *FEATURES).limit(sample) for label in (0, 1)
    )
    chosen = harmless.unionAll(secret)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen).select("label", "features")
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(rows)


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Adds ``probability`` and ``is_secret``; without a forest the labels decide alone."""
    if forest is None:
        rated = findings.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        rated = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings))
        rated = rated.withColumn("probability", vector_to_array("probability")[1])
    return rated.withColumn("is_secret", F.col("probability") >= 0.5)


def scan(docs: DataFrame, lake: Lake) -> DataFrame:
    """Every candidate of ``docs`` with the forest's verdict, learned from assumed labels.

    A value that is a secret at one place of a text is one at all its places there, so each has
    the highest probability among them.
    """
    findings = lake.replace(with_assumed_labels(candidates(docs)), "secrets", "candidates")
    same = Window.partitionBy("doc_key", "value")
    judged = judge(findings, grow(findings))
    return judged.withColumns({c: F.max(c).over(same) for c in ("probability", "is_secret")})


def mask_secrets(docs: DataFrame, lake: Lake, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay."""
    secrets = (
        scan(docs, lake).where("is_secret").groupBy("doc_key")
        .agg(F.sort_array(F.collect_set(F.struct(F.length("value"), "value")), asc=False)["value"].alias("__secrets"))
        .withColumnRenamed("doc_key", "__key")
    )
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    masked = F.aggregate("__secrets", F.col("text"), lambda text, value: F.replace(text, value, F.lit(mask)))
    joined = docs.join(secrets, key == F.col("__key"), "left")
    return joined.withColumn("text", F.coalesce(masked, "text")).select([F.col(f"`{c}`") for c in docs.columns])


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where ``documents`` hold credentials: character offset, length, digest and probability."""
    found = scan(read_input(spark, folder, "documents"), Lake.fresh(spark, "secrets"))
    return found.where("is_secret").select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability"
    )
