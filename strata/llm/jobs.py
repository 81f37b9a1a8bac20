"""Corpus jobs over the text tables: each takes (spark, folder of the tables) and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import find_contamination
from strata.llm.fingerprints import fingerprint_edits
from strata.llm.forest import near_duplicates
from strata.llm.importance import importance_sample
from strata.llm.language import identify_languages
from strata.llm.lines import drop_site_boilerplate
from strata.llm.mixing import mix_sources, tempered_weights
from strata.llm.ngram_join import ngram_components
from strata.llm.packing import pack_documents
from strata.llm.toxicity import learn_toxicity, score_toxicity
from strata.llm.urls import ALLOW, BLOCK, judge_urls

URL_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fixed fold of a document, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the documents that read most like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return importance_sample(table(spark, folder, "documents"), good)


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return drop_site_boilerplate(documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Order in which training reads the documents, with large sources toned down."""
    documents = table(spark, folder, "documents")
    return mix_sources(documents, tempered_weights(documents))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled for training, by rules and by what the rules teach about URLs."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the model."""
    documents = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(documents, table(spark, folder, "labels"), ~held_out)
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the known languages is held out to measure the model."""
    held_out = fold(F.col("doc_id"), 3) == 1
    return identify_languages(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_components(table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return near_duplicates(table(spark, folder, "embeddings"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, tried on versions of which half is replaced."""
    return fingerprint_edits(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is found in benchmark items, which training must not see."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
