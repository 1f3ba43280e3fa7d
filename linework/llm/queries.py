"""The corpus operators applied to the tables of one folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (
    audit, fingerprints, mixing, neighbours, packing, passages, quality, rules, scoring, secrets, similar, suffixes,
)
from linework.llm.columns import hash_sample, whole_text
from linework.llm.statistics import text_shares, text_statistics
from linework.sinks.checkpoints import checkpointed

#: Labelled documents on which the quality models are fitted, at most (about).
LABELLED_ROWS = 20_000


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where the secrets of every document lie, with a digest of those that fixed patterns find."""
    docs = _documents(spark, tables).select("doc_id", "text")
    model = secrets.train(secrets.labelled_tokens(docs))
    found = secrets.find_secrets(docs, model).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    counts = [_count_of(kind) for kind in secrets.KINDS]
    return found.select(
        "doc_id", *counts[:3], F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"), counts[3],
    )


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut and packed into sequences of 4096 tokens, with a checksum of each piece."""
    pieces = packing.pack(_documents(spark, tables), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document when sources are interleaved by their flattened sizes."""
    return mixing.mix(_documents(spark, tables))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of about ``LABELLED_ROWS`` rows of ``labels``, with their ``quality``."""
    chosen = hash_sample(labels.select("doc_id", "quality").dropna(), "doc_id", LABELLED_ROWS)
    return docs.join(F.broadcast(chosen), "doc_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The classifier trained on a bounded sample of ``labels``."""
    samples = labelled(docs.select("doc_id", "text"), labels)
    return quality.train(samples.select(quality.features(F.col("text")).alias("x"), F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = _documents(spark, tables).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = quality.score_ids(docs, quality_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed and learned quality rules."""
    docs = _documents(spark, tables).select("doc_id", "text")
    known = labelled(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    counted = known.select((F.col("quality") == 1).alias("keep"), text_statistics(whole_text()).alias("counts"))
    learned = rules.learn(counted.select("keep", *_rule_features()), list(text_shares("counts")) + ["repeats"])
    judged = docs.select("doc_id", text_statistics(whole_text()).alias("counts"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        judged.select("doc_id", *[F.col(f"counts.{c}") for c in counts], *_rule_features())
        .withColumn("base_failed", failed)
        .select("doc_id", *counts, "base_failed", (~F.col("base_failed") & ~rules.caught_by(learned)).alias("kept"))
    )


def _rule_features() -> list[Column]:
    repeats = F.col("counts.n_repeat_words") / F.greatest("counts.n_words", F.lit(1))
    return [c.alias(name) for name, c in text_shares("counts").items()] + [repeats.alias("repeats")]


def revision_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document are.

    The edited version ends with the beginning of the next document.
    """
    docs = _documents(spark, tables).select("doc_id", whole_text().alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    digests = docs.withColumn("passages", fingerprints.passages(F.col("text")))
    versions = fingerprints.with_next(digests, ["text", "passages"]).withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "passages",
        fingerprints.passages(F.col("edited")).alias("edited_passages"),
        "next_passages",
    )
    versions = checkpointed(versions).withColumn("row", F.monotonically_increasing_id())
    others = F.array(
        F.struct((2 * F.col("row")).alias("pair"), F.col("edited_passages").alias("b")),
        F.struct((2 * F.col("row") + 1).alias("pair"), F.col("next_passages").alias("b")),
    )
    alike = fingerprints.likeness(versions.select(F.col("passages").alias("a"), F.inline(others)))
    near = alike.groupBy(F.shiftright("pair", 1).alias("row")).agg(
        F.max(F.when(F.col("pair") % 2 == 0, F.col("likeness"))).alias("near_edited"),
        F.max(F.when(F.col("pair") % 2 == 1, F.col("likeness"))).alias("near_next"),
    )
    return versions.join(near, "row").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint(F.col("passages")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_passages")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages of 13 words and more that an earlier document has."""
    kept = passages.remove_repeated_passages(_documents(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without strings of 200 bytes and more that occur anywhere else."""
    kept = suffixes.remove_repeated_strings(_documents(spark, tables))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs, with each one's number of links."""
    return similar.similar_documents(_documents(spark, tables))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How usual every document's wording is, by a model of the whole corpus."""
    return scoring.score_documents(_documents(spark, tables))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, with each one's number of links and which one stays."""
    return neighbours.near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What every order of five document filters removes at each step, by source and label."""
    return audit.audit_filters(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
