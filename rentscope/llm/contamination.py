"""Benchmark decontamination: a prefix-filtered set join of benchmark windows with documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.common import (
    ROW, bounded_broadcast, identified, read_table, row_name, same_row, stored)

WINDOW = 10         # words of an item that must stand together in a document
SHINGLE = 3         # words of the tokens by which windows are looked up
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """A-Z in lower case, then the runs of digits, a-z and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER),
                                  r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, with the 1-based place of its first word."""
    def hashed(i: Column) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(F.lit(length), *[
            F.get(words, i + (k - 1)) for k in range(length)]).alias("token"))

    last = F.size(words) - length + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), hashed)).otherwise(F.array())


def _tokens(rows: DataFrame, words: Column, lengths: list[int], *keep: str) -> DataFrame:
    """One row for each shingle of the given lengths; a row without any gives a null one.

    The outer form keeps Spark from testing the array for emptiness before the words are cut, which
    would cut them anew for every shingle.
    """
    every = reduce(lambda a, b: F.concat(a, b), [_shingles(F.col("words"), n) for n in lengths])
    return (rows.withColumn("words", words).select(*keep, every.alias("shingles"))
            .select(*keep, F.inline_outer("shingles")))


def benchmark_windows(items: DataFrame, item_key: str, text: str, window: int) -> DataFrame:
    """(words, items): each distinct window and the items that have it, as strings."""
    words = items.select(F.col(item_key).cast("string").alias("item"),
                         plain_words(F.col(text)).alias("all")).where("size(all) > 0")
    size = F.least(F.size("all"), F.lit(window))
    return (words.select("item", "all", size.alias("n"), F.explode(
        F.sequence(F.lit(1), F.size("all") - size + 1)).alias("i"))
        .groupBy(F.slice("all", F.col("i"), F.col("n")).alias("words"))
        .agg(F.collect_set("item").alias("items")))


def find_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                        item_key: str = "item_id", item_text: str = "text", window: int = WINDOW
                        ) -> DataFrame:
    """Per row of ``docs``: (key, n_words, n_hit, item_ids), the words inside any benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer. It is a
    set of shingles all of which a document must have, so one of them, the rarest in the corpus, is
    enough to find the candidates (its necessary prefix). Their place must leave room for the whole
    window in the document; then the words are compared one by one.
    A null or empty text has no words, and neither does such an item; null item ids are not listed.
    Rows equal in key and text get equal results. An empty table on either side gives no hits.
    """
    windows = stored(benchmark_windows(items, item_key, item_text, window)
                     .withColumn("id", F.xxhash64("words")), "windows")
    lengths = sorted(r[0] for r in windows.select(
        F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    rows = identified(docs.select(key, text), key, text)
    words = plain_words(F.col(text))

    own = reduce(DataFrame.unionAll, [
        _tokens(windows.where(F.least(F.size("words"), F.lit(SHINGLE)) == n), F.col("words"), [n],
                "id") for n in lengths])
    own = stored(own, "window-tokens")
    counted = stored(
        _tokens(rows, words, lengths).join(bounded_broadcast(own.select("token").distinct()), "token")
        .groupBy("token").count(), "token-counts")
    rarest = stored(own.join(counted, "token").groupBy("id").agg(
        F.min(F.struct("count", "token", F.col("at").alias("offset"))).alias("prefix"),
        F.countDistinct("token").alias("n_found")).select("id", "prefix.token", "prefix.offset"),
        "prefixes")
    found = (_tokens(rows, words, lengths, *ROW)
             .join(bounded_broadcast(rarest), "token")
             .select(*ROW, "id", (F.col("at") - F.col("offset") + 1).alias("start"))
             .where("start > 0"))
    candidates = stored(
        found.join(windows, "id").groupBy(*[F.col(c).alias(f"{c}_c") for c in ROW]).agg(
            F.collect_list(F.struct("start", "words", "items")).alias("found")), "candidates")

    joined = rows.join(candidates, same_row(rows, "_c"), "left").withColumn("words", words)
    whole = F.filter("found", lambda c: (c["start"] + F.size(c["words"]) - 1 <= F.size("words")) & (
        F.slice("words", c["start"], F.size(c["words"])) == c["words"]))
    spans = F.array_sort(F.transform("hits", lambda c: F.struct(
        c["start"].alias("a"), (c["start"] + F.size(c["words"])).alias("b"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda s, c: F.struct(
        F.greatest(s["end"], c["b"]).alias("end"),
        (s["n"] + F.greatest(c["b"] - F.greatest(c["a"], s["end"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    return (joined.select(key, F.size("words").cast("long").alias("n_words"),
                          F.coalesce(whole, F.array()).alias("hits"))
            .select(key, "n_words", covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("item_ids")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_text(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any benchmark window, unchanged; ids may be null or repeat."""
    named = docs.withColumn("_row", row_name("doc_id", "text"))
    bad = (find_benchmark_text(named, read_table(spark, folder, "benchmark"), "_row")
           .where("n_hit > 0").select("_row").distinct())
    return named.join(bad, "_row", "left_anti").select(*docs.columns)
