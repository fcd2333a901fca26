"""Secret scan: known forms of credentials, and other strings that look random."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.common import labelled_sample, read_table, stored

# kind, pattern, group that holds the value, characters it must have
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
IDENTIFIER = r"[A-Za-z0-9_+/=-]{16,}"   # what the character models judge
FIRST, LETTERS = 33, 94                 # printable ASCII
PRIOR = 0.05            # weight of the second character's own frequency against that of the pair
SAMPLE_TEXTS = 2000     # texts whose words make up the ordinary samples, about
# Words that identifiers use everywhere, for corpora without prose, and how often they are joined.
COMMON_WORDS = ("base build cache check client code config content count create data default end error event "
                "field file filter find first from get group handler image index input item key last line "
                "list load local main model name node number object output page path query read request "
                "result run save server set size source start state status string table test text the time "
                "token type update user value version view with write").split()
COMMON_SAMPLES = 1000
# Three neighbouring words; parts of longer strings are none.
PLAIN_WORDS = r"(?<![A-Za-z0-9_+/=-])[A-Za-z]{2,12}(?:[\s.,;:!?]{1,3}[A-Za-z]{2,12}){2}(?![A-Za-z0-9_+/=-])"
MIN_EVIDENCE = 12.0                     # log of how much likelier a string must be as a random one
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches with their places in characters, those with short values left out.

    The text between matches gives the places: each match starts where the pieces so far end.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(pair["value"]) >= least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(
        pairs, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def _step(value: Column, i: Column) -> Column:
    """The number of the i-th pair of neighbouring characters."""
    return ((F.ascii(F.substr(value, i, F.lit(1))) - FIRST) * LETTERS
            + F.ascii(F.substr(value, i + 1, F.lit(1))) - FIRST)


def train_character_models(samples: DataFrame, value: str = "value", secret: str = "is_secret"
                           ) -> list[float]:
    """How much likelier each character follows another in random strings than in identifiers.

    Two Markov models of first order, one for each label of the samples, as the log of their ratio
    for each pair of printable characters. Each string counts once. Pairs are counted by Spark; at
    most 2 x 94 x 94 counts come to the driver. A pair seldom seen is judged by how common its second
    character is; without samples of a label its model is even.
    """
    v = F.col(value)
    samples = samples.select(value, secret).distinct()
    steps = F.when(F.length(v) > 1, F.sequence(F.lit(1), F.length(v) - 1)).otherwise(F.array())
    counts = {(r[0], r[1]): r[2] for r in samples.where(v.isNotNull()).select(
        F.col(secret).alias("s"), F.explode_outer(F.transform(steps, lambda i: _step(v, i))).alias("p")
    ).where("p is not null").groupBy("s", "p").count().collect()}
    chance = {}
    for s in (True, False):
        follows = [1 + sum(counts.get((s, a * LETTERS + b), 0) for a in range(LETTERS))
                   for b in range(LETTERS)]
        for a in range(LETTERS):
            row = [counts.get((s, a * LETTERS + b), 0) for b in range(LETTERS)]
            prior = 1 + PRIOR * sum(row)
            chance[s, a] = [(row[b] + prior * follows[b] / sum(follows)) / (sum(row) + prior)
                            for b in range(LETTERS)]
    return [math.log(x / y) for a in range(LETTERS)
            for x, y in zip(chance[True, a], chance[False, a], strict=True)]


def labelled_strings(df: DataFrame, key: str, text: str) -> DataFrame:
    """(value, is_secret): ordinary identifiers and random strings to learn from.

    Ordinary ones are neighbouring words of about ``SAMPLE_TEXTS`` texts and some common words, three
    at a time, joined in the usual ways or followed by a number. Long strings of the texts are never among them, so
    however many secrets a corpus holds, none is learnt as ordinary. Random ones are digests of
    these, written in the usual alphabets.
    """
    some = labelled_sample(df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(1).alias("all")),
                           "all", "key", SAMPLE_TEXTS)
    three = some.select(F.explode(F.regexp_extract_all("text", F.lit(PLAIN_WORDS), F.lit(0))).alias("w"))
    known = F.array(*[F.lit(w) for w in COMMON_WORDS])
    three = three.unionByName(df.sparkSession.range(COMMON_SAMPLES).select(F.array_join(F.array(*[
        F.get(known, F.pmod(F.hash("id", F.lit(i)), F.lit(len(COMMON_WORDS)))) for i in range(3)]), " ").alias("w"))
    ).distinct()

    def joined(by: str) -> Column:
        return F.regexp_replace("w", r"[^A-Za-z]+", by)

    way = F.pmod(F.hash("w"), F.lit(8))
    ordinary = three.select(
        F.when(way < 3, joined("_")).when(way == 3, joined("-")).when(way == 4, F.upper(joined("_")))
        .when(way == 5, joined("/")).when(way == 6, F.replace(F.initcap(joined(" ")), F.lit(" "), F.lit("")))
        .otherwise(F.concat(joined("_"), F.lit("_"), F.abs(F.xxhash64("w")).cast("string"))).alias("value"))
    digest = F.sha2("value", 256)
    letters = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    way = F.pmod(F.hash("value"), F.lit(6))
    random = ordinary.select(F.when(way < 3, letters).when(way == 3, F.upper(letters))
                             .when(way == 4, F.lower(letters)).otherwise(digest).alias("value"))
    return ordinary.withColumn("is_secret", F.lit(False)).unionByName(
        random.withColumn("is_secret", F.lit(True)))


def evidence(value: Column, ratio: list[float]) -> Column:
    """The log-likelihood ratio of a string: random against ordinary."""
    table = F.split(F.lit(" ".join(f"{x:.3f}" for x in ratio)), " ").cast("array<double>")
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, _step(value, i)))


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def scan_for_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans): arrays of spans (start, rank, kind, end, value) in order of place.

    ``base`` has the matches of the known forms (``KINDS``). ``spans`` adds strings of kind
    ``random``: long identifiers apart from those that character models call random rather than
    ordinary. What is ordinary they learn from the corpus's own words (``labelled_strings``).
    A null or empty text has no spans; equal rows get equal results; other columns are dropped; an
    empty table gives no rows.
    """
    found = stored(df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        key, F.array_sort(F.concat(*[matches(F.col("text"), i, *k) for i, k in enumerate(KINDS)])
                          ).alias("base"),
        matches(F.col("text"), len(KINDS), "random", IDENTIFIER, 0, 16).alias("long")), "spans")
    found = found.withColumn("long", F.filter("long", lambda s: _apart(s, F.col("base"))))
    ratio = train_character_models(labelled_strings(df, key, text))
    random = F.filter("long", lambda s: evidence(s["value"], ratio) > MIN_EVIDENCE)
    return found.select(key, "base", F.array_sort(F.concat("base", random)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of secret in every document, and where they stand."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return scan_for_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(k[0]).alias(f"n_{k[0]}") for k in KINDS],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
