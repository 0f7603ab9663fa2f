"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage
before it kept.  ``run`` writes every stage's result as Parquet and reads it
back, so a lost executor never costs more than the stage at hand.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.line_dedup import drop_repeated_passages
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_copies import near_copies
from marketlens.llm.packing import sequences
from marketlens.llm.text import word_count
from marketlens.llm.toxicity import TOXIC_SCORE, learn_examples, toxicity
from marketlens.session import run_folder


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in one struct, where no operator's own columns can clash with them."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("other columns"))


def _restored(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again."""
    return result.select(*[F.col(c) if c in used else F.col(f"`other columns`.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic against the labelled examples in ``labels``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    score = toxicity(docs, learn_examples(docs, labels))["score"]
    return docs.where(score < TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that stand in an earlier document; every document stays, if only with an empty text."""
    used = ("doc_id", "text")
    cleaned = _restored(drop_repeated_passages(_set_apart(docs, *used)), docs, *used)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    used = ("doc_id", "text", "source")
    mixed = mix_sources(_set_apart(docs, *used), word_count(F.col("text")))
    taken = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return _restored(taken, docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
