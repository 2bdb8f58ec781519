"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the
last keep the columns of ``docs``, so stages can be run one by one with their
results written in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import common, mixing, packing, quality, simhash, substrings
from rfmforge.llm.encode import tokenizer_path
from rfmforge.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one, so that no operator takes them for its own."""
    others = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns) if name not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("__others"))


def _unpacked(packed: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that ``_packed`` took, in their order."""
    return packed.select(*[F.col(name) if name in used else F.col(f"__others.c{i}").alias(name) for i, name in enumerate(columns)])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(_packed(docs, "text", "lang"), quality.language_references(docs))
    return _unpacked(judged.where("kept"), docs.columns, "text", "lang")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    cut = _unpacked(substrings.drop_repeats(_packed(docs, "doc_id", "text")), docs.columns, "doc_id", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources take their target shares."""
    used = ("doc_id", "text", "source")
    return _unpacked(mixing.mix_sources(_packed(docs, *used)), docs.columns, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: each piece with its ids and its place in a sequence.

    A sequence is the ``ids`` of its pieces, little-endian 32-bit integers, in order of ``offset``.
    """
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
