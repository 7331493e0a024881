"""Turn raw documents into token ids for training, in five stages.

Each stage takes what the one before it kept and writes its result, so a run that stops can go on from the last stage.
Run it from a session whose ``spark.checkpoint.dir`` is a shared folder:

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/tokens")

The folder of tables holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.byte_bpe import encode, read_ranks, vocabulary_file
from ledgerstar.llm.decontaminate import contaminated, find_benchmark_passages
from ledgerstar.llm.jaccard_join import link_near_duplicates
from ledgerstar.llm.jobs import GOOD, fold, table
from ledgerstar.llm.personal_data import find_personal_data, masked
from ledgerstar.llm.quality_classifier import score_quality
from ledgerstar.llm.scratch import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents but those with the given ids; documents without an id stay."""
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_quality(docs, table(spark, tables_dir, "labels"), fold("doc_id", 4) != 2)
    return without(docs, scores.where(F.col("score") < GOOD).select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of several equal rows."""
    groups = link_near_duplicates(docs)
    kept = without(docs, groups.where("doc_id <> component_id").select("doc_id"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which passages of benchmark items make up a twentieth or more."""
    found = find_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))
    return without(docs, found.where(contaminated()).select("doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace mail and IP addresses, card and phone numbers by their kinds in brackets."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), ["row"])
    clean = found.select("row", masked(F.col("row.text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encoded = encode(docs, read_ranks(spark, vocabulary_file()), ["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of each is stored and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
