"""Jobs over the tables of a folder: each applies one operator to a whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relsnap.llm import (
    filter_audit, hard_negatives, licenses, near_duplicates, packing, page_text, personal_data, quality_classifier, quality_rules, secrets, sharding, vector_search, word_bpe)
from relsnap.session import scratch_dir

#: Environment variable with the folder of tokenizer files.
TOKENIZERS = "TOKENIZER_DIR"
CLOSING_ID = 1
SHARDS = 24
#: Texts that a Python worker takes at a time. Spark's default suits short rows; that many long texts take too much memory.
BATCH_TEXTS = 500
KEEP_SCORE = 0.3
#: Documents of one fold in HELD_OUT_FOLDS are never learned from, so the classifier can be measured on them.
HELD_OUT_FOLDS = 5


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name in ("documents", "pages"):
        _bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Read on the driver and sent along with the tasks, which may not see the folder."""
    with open(os.path.join(os.environ[TOKENIZERS], name), encoding="utf-8") as file:
        return file.read()


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all of them."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors, vectors.where("vec_id % 100 = 0")).select(
        F.col("query_id").cast("long"), F.col("rank").cast("int"), F.col("vec_id").cast("long"), F.col("score").cast("long"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Families of documents that share nine tenths of their three-word shingles."""
    found = near_duplicates.link_documents(_table(spark, folder, "documents"), percent=90, words=3)
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold addresses, card numbers and telephone numbers."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(number: int) -> Column:
        return F.size(F.filter("formatted", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.spans_text(F.col("formatted")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum in place of each piece's tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), CLOSING_ID, digest=True)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def word_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of word-piece tokens, and digests of its ids and of their decoded text."""
    digest = word_bpe.round_trip_digest(_tokenizer("word_bpe_49k.json"), F.col("text"))
    return _table(spark, folder, "documents").select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many, and each one's kind, place and score."""
    forest = secrets.Forest.train(spark, secrets.example_findings())
    found = secrets.find_secrets(forest, F.col("text"), F.col("source"))
    return _table(spark, folder, "documents").select("doc_id", found.alias("findings")).select(
        "doc_id", F.size("findings").cast("long").alias("n_secrets"), "findings")


def _quality_model(spark: SparkSession, folder: str) -> quality_classifier.CompressionModel:
    """Fitted to the labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.fit(_table(spark, folder, "documents"), labels)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good text."""
    score = quality_classifier.quality_score(_quality_model(spark, folder), F.col("text"))
    return _table(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are well formed, with the counts behind the verdict."""
    judged = quality_rules.assess_documents(_table(spark, folder, "documents"))
    return judged.select("doc_id", *(f"statistics.{c}" for c in quality_rules.COUNTS), "base_failed", "kept", "outlier_distance")


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes, and where."""
    return _table(spark, folder, "documents").select("doc_id", licenses.find_licences(F.col("text")).alias("licences"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, what is hard to tell from each of its five best positives. Every seventh label is taken to be wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def sharded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; shards hold nearly the same number of bytes."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_records(documents, "doc_id", "size", SHARDS, scratch_dir(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes, in every order of them and for each language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def keep_well_formed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    _bound_batches(spark)
    return quality_rules.keep_well_formed(docs)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for bad text."""
    return docs.where(quality_classifier.quality_score(_quality_model(spark, folder), F.col("text")) >= KEEP_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each family of near duplicates."""
    _bound_batches(spark)
    return near_duplicates.keep_first(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters anew where that changed something."""
    _bound_batches(spark)
    forest = secrets.Forest.train(spark, secrets.example_findings())
    # The findings' name is longer than any column's, so it can't be one of them.
    name = "_".join(["findings", *docs.columns])
    found = docs.withColumn(name, secrets.find_secrets(forest, F.col("text"), F.col("source")))
    masked = found.withColumn("text", secrets.mask_secrets(F.col("text"), F.col(name)))
    length = F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, with their tokens."""
    _bound_batches(spark)
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), CLOSING_ID)
