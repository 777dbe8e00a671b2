"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

import logging
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from limnostar.llm.anchor_dedup import remove_repeated_passages
from limnostar.llm.decontamination import flag_contaminated
from limnostar.llm.extraction import fit_extractor, label_by_landmarks
from limnostar.llm.jaccard import JaccardJoin
from limnostar.llm.mixing import assign_cyclic_weights, plan_mix
from limnostar.llm.pseudonyms import pseudonymize
from limnostar.llm.quality import KEEP_THRESHOLD, fit_quality_model, is_held_out
from limnostar.llm.sharding import assign_shards
from limnostar.llm.suffix_dedup import remove_repeated_bytes
from limnostar.llm.top_k import quantize, top_inner_products
from limnostar.sources.tables import read_table

logger = logging.getLogger(__name__)

N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SECRET_SETTING = "spark.limnostar.pseudonym.secret"


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two substitutions."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    shards = assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS, carry=[checksum]
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, keyed by ``PSEUDONYM_SECRET_SETTING``."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, "")
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_SECRET_SETTING
        )
    documents = read_table(spark, data_dir, "documents")
    pseudonymized = pseudonymize(documents, blake2b(secret.encode()).digest())
    return pseudonymized.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_replaced")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content with a model trained on pages that have HTML landmarks."""
    pages = read_table(spark, data_dir, "pages")
    texts = fit_extractor(label_by_landmarks(pages)).extract(pages)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and report each document's word counts and output hash."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's counts and output hash."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.75
    )
    return join.components().select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus word count, capped at two epochs per source."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_EPOCHS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, find the top 20 other quantized vectors by inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = documents.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))
