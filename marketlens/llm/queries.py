"""The operators over a folder of Parquet tables, with production parameters.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each as ``<name>.parquet``.  Every function takes ``(spark,
folder)`` and returns one result over all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_copies as EXACT
from marketlens.llm import language_model as LM
from marketlens.llm import main_text as PAGES
from marketlens.llm import mixing as MIX
from marketlens.llm import near_copies as NEAR
from marketlens.llm import packing as PACK
from marketlens.llm import personal_data as PERSONAL
from marketlens.llm import token_alignment as TOKENS
from marketlens.llm import toxicity as TOX
from marketlens.llm import url_filter as URLS
from marketlens.llm import vector_search as VECTORS
from marketlens.llm.text import id_remainder, word_count


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, in 64ths rounded down."""
    embeddings = _table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", VECTORS.whole_components(F.col("embedding")).alias("vector"))
    return VECTORS.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    return LM.score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                              "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return PAGES.main_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents")
    return MIX.mix_sources(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the digest covers the full matches, ``spans`` all finds."""
    found = PERSONAL.personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in PERSONAL.KINDS),
                        F.sha2(F.col("strict").cast("binary"), 256).alias("base_sha256"), "spans")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return EXACT.exact_copies(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return NEAR.near_copies(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    index = TOX.learn_examples(docs, labels.where(~held_out))
    scored = docs.select("doc_id", TOX.toxicity(docs, index).alias("found"))
    return scored.select("doc_id", held_out.alias("held_out"), "found.score",
                         (F.col("found.score") >= TOX.TOXIC_SCORE).cast("int").alias("predicted"), "found.evidence")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences."""
    packed = PACK.sequences(_table(spark, folder, "documents"))
    parts = F.explode(F.arrays_zip("doc_ids", "pieces", "texts", "starts")).alias("x")
    return packed.select("sequence", "sequence_length", parts).select(
        F.col("x.doc_ids").alias("doc_id"), F.col("x.pieces").alias("piece"), word_count(F.col("x.texts")).alias("length"),
        "sequence", "sequence_length", F.col("x.starts").alias("start"))


#: Which hosts and paths to keep or leave out, whatever their words say.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep the address of every page."""
    return URLS.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned; ``tokenizers`` is their folder, by default TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = TOKENS.align_tokens(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
