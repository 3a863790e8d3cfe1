"""Corpus questions as jobs of ``(spark, data_dir)`` over whole tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.audit import COUNTS, audit_filters
from taxilens.llm.languages import fit_languages, predicted_language
from taxilens.llm.licenses import license_notices
from taxilens.llm.mixing import mix_sources
from taxilens.llm.near_duplicates import near_duplicate_components
from taxilens.llm.neighbours import nearest
from taxilens.llm.packing import pack_best_fit
from taxilens.llm.scratch import saved
from taxilens.llm.secrets import find_secrets
from taxilens.llm.shards import place_on_shards
from taxilens.llm.token_counts import count_tokens
from taxilens.llm.tokens import token_pieces
from taxilens.llm.urls import judge_urls
from taxilens.llm.whitening import finite_vectors, identity_error, whiten
from taxilens.session import work_path
from taxilens.sources.tables import read_table

BASIC_KINDS = ("assign", "access", "hex")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90% shared three-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), words=3, percent=90)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the three basic kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASIC_KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*BASIC_KINDS))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces, packed into sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    return pack_best_fit(saved(pieces, "pieces"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document, out of 64."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return place_on_shards(docs, ["doc_id"], [f"shard-{i:02}" for i in range(64)])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their place and how much of the notice is there."""
    return license_notices(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule or path template."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, found through layered graphs."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight widest principal components, with the share of variance that each explains.

    Components become whole numbers first (1,024 steps a unit, moved up by
    100,000), so that ``deviation``, the squared distance from the mean times
    the squared row count, is exact; it is null where it exceeds a long.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * 1024) + 100_000)
    table = finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    rows, model = whiten(table.select("vec_id", steps.alias("vector")), 8)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    apart = F.zip_with(F.col("vector").cast("array<long>"), F.lit([int(s) for s in model.sums]), lambda x, s: x * model.rows - s)
    exact = "decimal(38,0)"
    square = lambda total, d: (total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast(exact)
    shares = F.lit([float(v / model.total) for v in model.variances])
    return (
        rows.select("vec_id", F.aggregate(apart, F.lit(0).cast(exact), square).try_cast("long").alias("deviation"), F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(shares, F.col("pos")).alias("explained"),
            F.lit(identity_error(rows, model)).alias("identity_error"),
        )
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of application.

    A: under 100 words; B: less than 80% distinct words; C: more than 10%
    capital letters; D: holds one of the marks ``#$%&*|``; E: copy of an earlier text.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    failures = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"),
        "D": F.regexp_like("text", F.lit("[#$%&*|]")),
    }
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    counts = audit_filters(docs, read_table(spark, data_dir, "labels"), failures, copies="E")
    return counts.select("part", "filter_order", "step", *COUNTS)


def token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence of 1,024 tokens.

    Give the folder ``cache`` to reuse the counts of earlier runs; without it every distinct text is encoded.
    """
    cache = cache or work_path(spark, "llm", f"token-counts-{uuid4().hex}")
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
