"""From raw documents to packed training sequences.

Five stages clean and arrange a corpus: toxic documents go, lines that a site repeats everywhere are dropped, one
document of each group of near copies stays, the sources are interleaved in their target proportions, and the
rest is packed into training sequences that keep these proportions. Each stage is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.jobs import TOKENIZER_FILE, table
from strata.llm.lines import drop_site_boilerplate
from strata.llm.mixing import mix_sources, tempered_weights
from strata.llm.ngram_join import ngram_components
from strata.llm.packing import pack_in_order
from strata.llm.tables import settle
from strata.llm.toxicity import learn_toxicity, score_toxicity

BLOCK_CHARS = 10_000  # sources take turns after about a sequence's worth of text


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    model = learn_toxicity(docs, table(spark, folder, "labels"), F.lit(True))
    return _without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    cleaned = drop_site_boilerplate(docs)
    length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    return _without(docs, ngram_components(docs).where("doc_id != component_id"))


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, laid out in the order in which the sources keep their target proportions."""
    placed = docs.join(_places(docs).withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences, which take up the documents in their mixed order."""
    slots = _places(docs).select("doc_id", "_place.slot")  # the same as when the sources were interleaved
    return pack_in_order(docs, slots, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop site boilerplate", drop_boilerplate),
    ("keep one of near copies", drop_near_copies),
    ("interleave sources", interleave_sources),
    ("pack sequences", pack),
]


def _places(docs: DataFrame) -> DataFrame:
    """Each doc_id once, with its _place (slot, start) in the mixed order."""
    return mix_sources(docs, tempered_weights(docs), block_chars=BLOCK_CHARS).groupBy("doc_id").agg(
        F.min(F.struct("slot", "start")).alias("_place"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = rejected.select(F.col("doc_id").alias("_rejected")).where("_rejected IS NOT NULL").distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
