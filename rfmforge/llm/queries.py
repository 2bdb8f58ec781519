"""The text operators applied to whole tables, with their production settings.

Each function takes (spark, tables_dir) and returns one row per input row, or
per piece or neighbour, with digests of what the operator made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_work_dir
from ..sources.tables import read_table
from . import katz, licenses, mixing, neighbours, packing, quality, simhash, substrings, token_files, top_products, warc, whole_vectors
from .common import stored
from .encode import tokenizer_path


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, against references from all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs, quality.language_references(docs)).drop("text", "lang")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = read_table(spark, tables_dir, "documents")
    index = licenses.LicenceIndex(*licenses.document_frequencies(docs))
    return licenses.scan_licences(docs, index)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, and digest what the files give back."""
    folder = shared_work_dir(spark, "text", f"token-ids-{uuid.uuid4().hex}")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that large sources give way to small ones, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens, and a checksum of their ids."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many an earlier document repeats, and a digest of the rest."""
    cut = substrings.drop_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, under a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model, words = katz.fit_katz(docs.where(katz.in_training()))
    scores = stored(katz.score_texts(docs, model, words), "scores", lean=True)
    return scores.select("doc_id", (~katz.in_training()).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, against all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def highest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector with all others."""
    vectors = whole_vectors.whole_vectors(read_table(spark, tables_dir, "embeddings"), 64)
    return top_products.highest_products(vectors, F.col("vec_id") % 20 == 0)


MIN_REVISIT_BYTES = 100


def _page_name(column: str) -> Column:
    return F.concat(F.lit("urn:page:"), column)


def _page_number(column: str) -> Column:
    return F.substring_index(column, ":", -1).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, equal pages once, and digest what the archives give back."""
    warc.register_warc(spark)
    folder = shared_work_dir(spark, "text", f"warc-{uuid.uuid4().hex}")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("length", F.octet_length("payload").cast("long"))
    # Short payloads are never shared; a key of their own keeps them from meeting in one task.
    key = F.when(F.col("length") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(F.concat(F.lit("page "), "page_id"))
    pages = pages.withColumn("key", key)
    firsts = pages.groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    joined = pages.join(firsts, "key", "left")
    again = F.col("page_id") > F.col("first")
    records = joined.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        _page_name("page_id").alias("record_id"),
        F.coalesce("url", _page_name("page_id")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(again, _page_name("first")).alias("refers_to"),
        F.col("length").alias("payload_length"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)
    archive = spark.read.format("warc")
    responses = archive.load(folder).where("record_type = 'response'").select("record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
    headers = "record_type string, record_id string, payload_digest string, refers_to string, payload_length long"
    revisits = archive.schema(headers).load(folder).where("record_type = 'revisit'").select("record_id", F.col("payload_length").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", "refers_to")
    return responses.unionByName(revisits).select(_page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page_number("refers_to").alias("refers_to"))
