"""The operators applied to the tables of one folder.

Each function takes a Spark session and the folder with the parquet tables,
reads them whole and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.llm import (benchmark_overlap, byte_bpe, chat_snapshots, embedding_links, language_id, near_copies,
                             quality_resampling, source_mix, target_sampling, token_counts, url_language_model, warc)
from clickwright.session import scratch_path

URL_RULES = [
    url_language_model.Rule("net", "/", "block"),
    url_language_model.Rule("example.net", "/en/", "allow"),
    url_language_model.Rule("example.com", "/de/", "block"),
    url_language_model.Rule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good and not as toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, class_id, kept): each document's class of near-copies and whether it stands for the class."""
    classes = near_copies.near_copy_classes(_table(spark, folder, "documents"))
    kept = F.col("id").eqNullSafe(F.col("class_id")) & F.col("digest").eqNullSafe(F.col("class_digest"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", kept.alias("kept"))


def source_mix_words(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source): how many words of each document the mix takes."""
    mixed = source_mix.mix_by_weight(_table(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(conv_id, n_turns, text): rendered conversations without snapshots of longer ones."""
    return chat_snapshots.maximal_conversations(_table(spark, folder, "conversations")).withColumnRenamed("id", "conv_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, host, path, rule, verdict, score): which pages' URLs to fetch."""
    return url_language_model.judge_urls(_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, tokens, edits, tokens_after, encoded_again): token counts before and after personal data is replaced."""
    counts = token_counts.count_with_edits(_table(spark, folder, "documents"), token_counts.personal_data_edits)
    return counts.withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, verified): the pages written
    to WARC archives in the shared scratch folder and read back."""
    pages = _table(spark, folder, "pages").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("page_id").alias("order"), "url",
        F.encode("html", "UTF-8").alias("payload"))
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.archived_copies(pages), path, "2026-01-01T00:00:00Z")

    def page(column: str):
        return F.regexp_extract(column, r"(-?\d+)$", 1).cast("long")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "verified")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, importance): the documents drawn for their likeness to those labelled as good."""
    drawn = quality_resampling.resample(_table(spark, folder, "documents"), good_documents(spark, folder))
    return drawn.select(F.col("id").alias("doc_id"), "importance")


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): near-copies among the embeddings."""
    return embedding_links.link_embeddings(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, in_range): languages by a model that has not seen the held-out quarter."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): documents that hold benchmark items."""
    found = benchmark_overlap.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): documents drawn for their likeness to the benchmark texts,
    which is how a general corpus is narrowed down to a subject."""
    drawn = target_sampling.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document as token ids and back, as digests."""
    tokens = byte_bpe.default_vocabulary()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents"), tokens), tokens)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
