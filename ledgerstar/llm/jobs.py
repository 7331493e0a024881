"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.byte_bpe import decode, encode, read_ranks, vocabulary_file
from ledgerstar.llm.decontaminate import contaminated, find_benchmark_passages
from ledgerstar.llm.hard_negatives import mine_hard_negatives
from ledgerstar.llm.jaccard_join import link_near_duplicates
from ledgerstar.llm.language_id import identify_languages
from ledgerstar.llm.lexical_search import index_documents, search
from ledgerstar.llm.lm_score import score_texts
from ledgerstar.llm.nearest_vectors import nearest
from ledgerstar.llm.personal_data import KINDS, counted, find_personal_data, listed
from ledgerstar.llm.quality_classifier import score_quality
from ledgerstar.llm.quality_rules import judge_documents
from ledgerstar.llm.sharding import shard_documents
from ledgerstar.llm.url_reputation import Rule, judge_urls
from ledgerstar.llm.vector_tiles import quantised

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

#: Least quality score of a document worth keeping.
GOOD = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the address rules, else by its host's reputation."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it passes its own rules and those on its host."""
    return judge_documents(table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand inside passages of benchmark items."""
    found = find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), "n_near")


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in forty shards of nearly equal bytes."""
    return shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_near_duplicates(table(spark, tables_dir, "documents"))


def fold(key: str, folds: int):
    """Part of the documents that a key belongs to, the same in every job."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, as hashes."""
    ranks = read_ranks(spark, vocabulary_file())
    encoded = encode(table(spark, tables_dir, "documents"), ranks, ["doc_id"])
    named = encoded.withColumn("row", F.struct("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")))
    return decode(named, ranks, ["row"]).select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    vocabulary = read_ranks(spark, vocabulary_file(name="byte_bpe_multi_50k.tiktoken"))
    found = identify_languages(docs, fold("doc_id", 5) != 0, vocabulary)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    found = score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), fold("doc_id", 4) != 2)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by a model of four fifths of them."""
    found = score_texts(table(spark, tables_dir, "documents"), fold("doc_id", 5) != 1)
    return found.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    found = find_personal_data(table(spark, tables_dir, "documents"), ["doc_id"])
    counts = [counted("base", i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item, by the terms they share."""
    return search(index_documents(table(spark, tables_dir, "documents")), table(spark, tables_dir, "benchmark"), 50)


def whole_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in steps of 1/256, null where a component is missing or not finite."""
    return table(spark, tables_dir, "embeddings").withColumn("embedding", quantised("embedding", 256))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most like every fiftieth one."""
    found = nearest(whole_embeddings(spark, tables_dir), F.col("vec_id") % 50 == 0, 5, vector="embedding")
    return found.withColumn("score", F.col("score").cast("long"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that score close to an anchor's positives but have another label, where a seventh of the labels is wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(whole_embeddings(spark, tables_dir).withColumn("label", label), F.col("vec_id") % 100 == 0, vector="embedding")
