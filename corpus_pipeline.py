"""Cleaning a document corpus for training: five stages, each stored before the next one reads it.

The stages work on a table like ``documents`` (doc_id, text and any other
columns). All but the last keep its columns; the last one returns token ids
and their source bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.llm.decontamination import find_contamination
from matchup.llm.language import fit_languages, language_of
from matchup.llm.near_duplicates import near_duplicates
from matchup.llm.pieces import default_model, encode_texts
from matchup.llm.secrets import find_secrets, redact
from matchup.session import join_path, materialize


def _whole_rows(docs: DataFrame) -> DataFrame:
    """(row, text): each row as one value, which an operator takes as its id and returns beside what it found.

    Ids may be missing or repeated, so a finding could not be traced to its row by them.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents have."""
    return docs.where(~language_of(spark, "text", fit_languages(docs))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates, and one of repeated rows."""
    # Stored, so that a row keeps its number however often it is read.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    kept = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    found = find_contamination(_whole_rows(docs), spark.read.parquet(join_path(sf_dir, "benchmark.parquet")), doc_id="row")
    return found.where(F.size("hits") == 0).select("doc_id.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    found = (find_secrets(docs).where(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"])
             .toDF("_blob", "_findings"))
    hidden = F.when(F.col("_findings").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_findings")))
    return (docs.join(found, F.sha2("text", 256) == F.col("_blob"), "left")
            .withColumn("text", hidden).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, the source bytes of each, and the text that a model reads in them."""
    return encode_texts(docs, default_model(), decoded=True)


STAGES = [
    ("language ID", drop_unknown_languages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
