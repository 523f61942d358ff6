"""Document fingerprints from what follows common words.

Common words stand everywhere in running text, but the content words after them
are typical of a document.  Each common word (and each start of a line, for
tables and lists) anchors a signature: the chain of the next two content words.
The set of signatures survives changed layout, case and punctuation, and partly
copied texts share part of it.

Everything here is a Spark expression, so it runs inside the query's own code.
A fingerprint starts with the size of its set.  ``similar_texts`` searches a corpus by
that size: only sets of similar size can be alike, and a comparison first checks
whether the sizes alone rule the wanted likeness out.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored

SIMILAR = 0.8
# Signatures in a greater share of all sets are the last to be searched for.
OFTEN = 1 / 1000

# The most frequent words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to a in is that it for on was with be as at by this are from
der die und den von zu das sich mit des auf für ist im dem nicht ein eine
de la le et les en un du une que est pour qui dans au sur par pas
el y los se del las no por con su para al lo
""".split()

_ANCHOR = "\u0001"
# Parts of the ordered documents that one task pairs with their neighbours.
_PARTS_PER_PARTITION = 4


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words that tries only those with the right first letter."""
    letters = sorted({w[0] for w in words})
    return "|".join(f"{a}(?:{'|'.join(sorted({w[1:] for w in words if w[0] == a}, key=len, reverse=True))})" for a in letters)


def signatures(text: Column | str) -> Column:
    """The signatures of a text as a sorted array of distinct numbers.

    A text of common words only has one signature, of itself; an empty or null
    text has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.replace(F.concat(F.lit("\n"), F.lower(text)), F.lit("\n"), F.lit(f" {_ANCHOR} "))
    words = F.concat(F.regexp_replace(lines, rf"[^\p{{L}}{_ANCHOR}]+", " "), F.lit(" "))
    marked = F.regexp_replace(words, f" (?:{_any_of(COMMON_WORDS)})(?= )", f" {_ANCHOR}")
    word = f"[^ {_ANCHOR}]+"
    chains = F.regexp_extract_all(marked, F.lit(f"(?={_ANCHOR} ({word}(?:(?: {_ANCHOR})* {word})?))"), F.lit(1))
    hashed = F.transform(chains, lambda c: F.xxhash64(F.replace(c, F.lit(f" {_ANCHOR}"), F.lit(""))).bitwiseAND(F.lit(0xFFFFFFFF)))
    distinct = F.array_sort(F.array_distinct(hashed))
    itself = F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF))))
    # The array is made once and then named, for the choice reads it twice.
    return F.transform(F.array(distinct), lambda found: F.when(F.size(found) > 0, found).otherwise(itself))[0]


def fingerprint(found: Column | str) -> Column:
    """Signatures as text: their number, then each in hexadecimal."""
    found = F.col(found) if isinstance(found, str) else found
    return F.concat_ws(":", F.lpad(F.size(found).cast("string"), 8, "0"), F.array_join(F.transform(found, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), ""))


def likeness(a: Column | str, b: Column | str, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two arrays of signatures, 0 to 1.

    Sets whose sizes alone keep it under ``at_least`` give 0 without a
    comparison.  Two empty sets are alike.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    fewer, more = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return (
        F.when(more == 0, F.lit(1.0))
        .when((fewer == 0) | (fewer < more * F.lit(at_least)), F.lit(0.0))
        .otherwise(both / (fewer + more - both)))


def similar_texts(docs: DataFrame, at_least: float = SIMILAR) -> DataFrame:
    """All pairs of texts in ``docs`` (``doc_id``, ``text``) whose signatures have a
    likeness of ``at_least``, more than 0: ``a``, ``b`` and ``likeness``.

    Sets are dealt into bands by their size, each ``1 / at_least`` times as wide as the
    one before, so partners lie in the same band or the next.  Two partners share one
    of the rarest signatures of each, the prefix; only sets that meet by band and
    prefix are compared.

    Texts with equal signatures are one set, and the smallest id stands for them, also
    for repeated rows.  Texts without signatures are like no other.
    """
    found = docs.select("doc_id", signatures("text").alias("_set")).where(F.size("_set") > 0)
    sets = found.groupBy("_set").agg(F.min("doc_id").alias("doc_id")).withColumns({"_n": F.size("_set"), "_key": F.monotonically_increasing_id()})
    # A little wider than needed, so that rounding never parts partners by two bands.
    width = max(1e-6, -math.log(at_least)) * (1 + 1e-9)
    sets = stored(sets.withColumn("_band", F.floor(F.log("_n") / width)), "signature sets")
    each = sets.select("_key", "_n", "_band", F.explode("_set").alias("_one"))
    # What is in more than a share of all sets goes last; a share of 1 / k leaves room
    # for k times as many signatures as a set has on average.
    often = each.groupBy("_one").agg(F.count(F.lit(1)).alias("_sets")).where(F.col("_sets") > max(2.0, sets.count() * OFTEN))
    ranked = each.join(F.broadcast(often), "_one", "left").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_key").orderBy(F.coalesce("_sets", F.lit(0)), "_one")))
    prefix = ranked.where(F.col("_rank") <= F.col("_n") - F.ceil(F.col("_n") * at_least - 1e-9) + 1).select("_key", "_n", "_band", "_one")
    other = prefix.select(F.col("_key").alias("_other"), F.col("_n").alias("_m"), F.col("_band").alias("_from"), "_one", F.explode(F.array("_band", F.col("_band") - 1)).alias("_band"))
    near = F.least("_n", "_m") >= F.greatest("_n", "_m") * at_least - 1e-9
    once = (F.col("_from") > F.col("_band")) | (F.col("_key") < F.col("_other"))
    pairs = prefix.join(other, ["_band", "_one"]).where(near & once).select("_key", "_other").distinct()
    right = sets.select(F.col("_key").alias("_other"), F.col("doc_id").alias("_b"), F.col("_set").alias("_with"))
    compared = pairs.join(sets, "_key").join(right, "_other").withColumn("likeness", likeness("_set", "_with", at_least - 1e-9))
    return compared.where(F.col("likeness") >= at_least).select(F.least("doc_id", "_b").alias("a"), F.greatest("doc_id", "_b").alias("b"), "likeness")


def beside_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Bring documents in descending doc_id order next to each other.

    Returns the rows with ``_part`` and ``_guest``, and the window in which
    ``lead`` finds the next document.  The order is cut into parts of about equal
    size; each part also gets the first document of the part after it, as a guest
    (and the last part that of the first), so every text is shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * _PARTS_PER_PARTITION
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    # A part's number grows as doc_id falls; null ids come last.
    placed = Bucketizer(splits=splits, inputCol="_id", outputCol="_bucket", handleInvalid="keep").transform(docs.withColumn("_id", F.col("doc_id").cast("double")))
    number = F.when(F.col("doc_id").isNull(), F.lit(len(splits))).otherwise(F.lit(len(splits)) - F.col("_bucket") - 1).cast("int")
    placed = placed.withColumn("_part", number).drop("_id", "_bucket")
    # One row for each part that has documents: as many as there are parts, at most.
    heads = placed.groupBy("_part").agg(F.max("doc_id").alias("_head")).orderBy("_part").collect()
    before = [(heads[k - 1]["_part"], h["_part"], h["_head"], k == 0) for k, h in enumerate(heads)]
    hosts = spark.createDataFrame(before, "_host int, _of int, _head long, _wraps boolean")
    guests = placed.join(F.broadcast(hosts), (F.col("_part") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_head")))
    guests = guests.select(*docs.columns, F.col("_host").alias("_part"), F.lit(True).alias("_guest"))
    rows = placed.withColumn("_guest", F.lit(False)).select(*docs.columns, "_part", "_guest").unionByName(guests)
    return rows, Window.partitionBy("_part").orderBy("_guest", F.col("doc_id").desc_nulls_last(), "text")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last third comes
    from the next document, and compare it with both."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, order = beside_next(docs)
    rows = rows.withColumns({"_n": F.char_length("text"), "_next": F.coalesce(F.lead("text").over(order), F.lit(""))})
    third = F.floor(F.col("_n") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("_n") - third), F.substring("_next", F.lit(1), third))
    rows = rows.withColumn("_edited", edited).select(
        "doc_id", "text", "_part", "_guest", F.col("_n").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        signatures("text").alias("_own"), signatures("_edited").alias("_changed"))
    rows = rows.withColumn("_after", F.lead("_own").over(order)).where("not _guest")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("_own").alias("fingerprint"), fingerprint("_changed").alias("edited_fingerprint"),
        likeness("_own", "_changed").alias("near_edited"), likeness("_own", F.coalesce("_after", "_own")).alias("near_next"))
