"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it.  All but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.languages import UNKNOWN, fit_languages, predicted_language
from taxilens.llm.mixing import mix_sources
from taxilens.llm.near_duplicates import near_duplicate_components
from taxilens.llm.packing import pack_best_fit
from taxilens.llm.scratch import saved, unused_name
from taxilens.llm.secrets import redact_secrets
from taxilens.llm.tokens import token_pieces
from taxilens.sources.tables import read_table


def label_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill missing ``lang`` with the predicted language; documents without any recognisable language go.

    Without a single labelled document there is no language to predict: all
    documents with a letter stay, and ``lang`` stays null.
    """
    model = fit_languages(docs)
    if not model.families:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    name = unused_name(docs, "found")
    found = docs.withColumn(name, predicted_language("text", model)["lang"]).where(F.col(name) != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", name)).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Groups link texts that share at least 80% of their five-word shingles.  Of
    rows that share a ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    groups = near_duplicate_components(docs, words=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    name = unused_name(docs, "copy")
    kept = docs.join(first, "doc_id", "left_semi").withColumn(name, copy).where(F.col(name) == 1)
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, passwords and tokens in the texts by their kind; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, repeating rows.

    Rows that share a ``doc_id`` are taken equally often; rows without one once.
    """
    taken, copy = unused_name(docs, "times"), unused_name(docs, "copy")
    times = mix_sources(docs).where("times > 0").groupBy("doc_id").agg(F.max("times").alias(taken))
    copies = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce(taken, F.lit(0)))
    repeated = docs.join(times, "doc_id", "left").withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 1,024 tokens.

    Pieces are placed by length alone; their ids move once, to join their place.
    """
    pieces = saved(token_pieces(docs).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack_best_fit(pieces.drop("ids"))
    return placed.join(pieces.select("_row", "ids"), "_row").drop("_row")


STAGES = [
    ("label_languages", label_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_secrets", remove_secrets),
    ("mix_to_weights", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
