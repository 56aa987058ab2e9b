"""Quality filter by distance between a document's histograms and its language's reference.

Two histograms are compared by Jensen-Shannon distance: classes of characters, and the most
common words of the language against all others.  The references are fitted on the corpus
itself.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.sources.inputs import read_input

#: Function words of each language, by which its texts are known.
COMMON_WORDS = {
    "en": "the of and to in is that it for as with was on by this are",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "es": "de la que el en y a los se del las un por con una su",
}
#: Characters other than lower-case letters, by class; what is in no class makes up the last bin.
CLASSES = {"upper": r"\p{Lu}+", "digit": "[0-9]+", "space": r"[\x20\x09-\x0D]+", "stop": r"[.,;:!?'\"()-]+"}
SPACES = " \t\n\x0b\f\r"
#: Texts with fewer words or characters than this are too short for their histograms to tell anything.
MIN_WORDS, MIN_CHARS = 50, 200
#: Greatest distance (0 to 1) from the reference at which a text is kept.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.32


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text of ``doc_id, text, lang``; a null text counts as empty.

    ``n_repeat_words`` counts the words in windows of three words that occur more than once.
    The windows are sorted by hash, so that equal ones are neighbours; the places of repeated
    ones, in order, then tell how many words they cover together.
    """
    known = F.create_map(*[F.lit(x) for lang, words in COMMON_WORDS.items() for x in (lang, words)])
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    rows = rows.withColumn("windows", F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                             (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) as h, i as at)))"""))
    rows = rows.withColumn("places", F.expr("""
        sort_array(transform(filter(windows, (w, i) -> w.h = get(windows, i - 1).h or w.h = get(windows, i + 1).h),
                             w -> w.at))"""))
    every = {form for words in COMMON_WORDS.values() for w in words.split() for form in (w, w.title(), w.upper())}
    rows = rows.withColumn("common", F.transform(F.filter("words", lambda w: w.isin(sorted(every))), F.lower))
    rows = rows.withColumn("listed", F.split(F.coalesce(known[F.coalesce("lang", F.lit(""))], F.lit("")), " "))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: _length_without(line, SPACES) > 0))
    # Most characters are lower-case letters: the other classes are looked for in what is left.
    rows = rows.withColumn("rest", F.regexp_replace("text", r"\p{Ll}+", ""))
    classes = [F.length("text") - F.length("rest")]
    classes += [F.length("rest") - F.length(F.regexp_replace("rest", inside, "")) for inside in CLASSES.values()]
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("n_chars"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _length_without(F.col("text"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""
            aggregate(places, cast(0 as long), (n, at) -> n + 3)
            - aggregate(transform(places, (at, i) -> greatest(0, 3 - at + get(places, i - 1))),
                        cast(0 as long), (n, x) -> n + coalesce(x, 0))""").alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        # Counted once more as a whole, the array is made once a text and not once a listed word.
        F.size("common").alias("n_common"),
        F.transform("listed", lambda c: F.size(F.filter("common", lambda w: w == c))).alias("word_counts"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the bins in ``total``, and the share that is in none of them."""
    bins = F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)))
    return F.transform(bins, lambda x: x / F.greatest(total, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 when equal, 1 when disjoint."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(docs: DataFrame, lake: Lake) -> DataFrame:
    """Verdict on every document, by base rules and by distance from its language's mean text.

    Adds ``character_distance``, ``word_distance``, ``base_failed`` and ``kept`` to the counts of
    ``measure``.  Rows without a language form one of their own; one without a word list is
    judged by characters alone.  The reference of a language is the mean share of each bin over
    its documents of some length, one row a language.  Repeated rows are judged each.
    """
    measured = lake.replace(measure(docs), "quality", "measured")
    shares = measured.withColumn("c", _shares(F.col("classes"), F.col("n_chars").cast("long"))).withColumn(
        "w", _shares(F.col("word_counts"), F.col("n_words"))
    )
    long_enough = (F.col("n_words") >= MIN_WORDS) & (F.col("n_chars") >= MIN_CHARS)
    width = max(len(words.split()) for words in COMMON_WORDS.values()) + 1
    references = (
        shares.where(long_enough)
        .groupBy("lang")
        .agg(
            F.array(*[F.avg(F.get("c", F.lit(i))) for i in range(len(CLASSES) + 2)]).alias("rc"),
            F.array(*[F.avg(F.get("w", F.lit(i))) for i in range(width)]).alias("rw"),
        )
        .withColumnRenamed("lang", "of")
    )
    compared = shares.join(references, shares.lang.eqNullSafe(references.of), "left").withColumns({
        "character_distance": F.when(long_enough, distance(F.col("c"), F.col("rc"))),
        "word_distance": F.when(long_enough, distance(F.col("w"), F.slice("rw", 1, F.size("w")))),
        "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
    })
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return compared.withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` read like texts of their language, with the counts behind it."""
    return judge(read_input(spark, folder, "documents"), Lake.fresh(spark, "quality"))
