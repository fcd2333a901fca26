"""From crawled documents to packed training sequences.

Each stage takes (session, documents, folder of the input tables) and returns the documents it
keeps; the last returns the packed pieces. ``run`` stores each stage's rows in the shared work
folder and reads them back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import contamination, lines, packing, quality, simhash
from rentscope.llm.common import read_table, stored

STAGES = [
    ("quality classifier", quality.keep_good_documents),
    ("line dedup", lines.drop_repeated_passages),
    ("near-dedup", simhash.drop_near_duplicates),
    ("benchmark decontamination", contamination.drop_contaminated),
    ("packing", packing.pack_remaining),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
