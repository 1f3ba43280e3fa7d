"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and works on all that the one before
kept; ``tables`` is the folder that also holds the labels. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import mixing, packing, quality, queries, secrets, similar
from linework.sinks.checkpoints import shared_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, takes for bad ones."""
    model = queries.quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies, once.

    Ids may be NULL or repeated, so a row goes by a hash of its id and text. Should two
    different rows share a hash, both stay.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = similar.similar_documents(docs.select(key.alias("doc_id"), "text"))
    classes = groups.select(F.col("doc_id").alias("key"), "class_id").distinct()
    rows = docs.select(key, "doc_id").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    least = rows.join(classes, "key").groupBy("class_id").agg(F.min(F.struct("doc_id", "key", "n")).alias("least"))
    chosen = docs.select(key, F.struct(*docs.columns).alias("row")).join(least.select("least.key", "least.n").distinct(), "key")
    repeated = chosen.where("n > 1").groupBy("key", "row.text").agg(F.min("row").alias("row"))
    return chosen.where("n = 1").select("row.*").unionByName(repeated.select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret by a mark; the rest of the text stays as it is."""
    model = secrets.train(secrets.labelled_tokens(docs))
    # The row travels as one column, so that its other columns can have any names.
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    clean = secrets.redact(secrets.find_secrets(rows, model))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in the order in which their sources are interleaved."""
    placed = mixing.mix(docs.withColumn("document", F.struct(*docs.columns)), keep=["document"])
    return placed.orderBy("slot", "place", "doc_id").select("document.*")


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a written table in the order in which they were written.

    Spark reads large files first. Names of files grow in length with their numbers,
    and within a piece of a file rows are numbered as they are read.
    """
    place = {"_file": F.input_file_name(), "_start": F.input_file_block_start(), "_row": F.monotonically_increasing_id()}
    return docs.withColumns(place).orderBy(F.length("_file"), "_file", "_start", "_row").drop(*place)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them, in the order of the mixture, into sequences of 4096 tokens."""
    return packing.pack(in_written_order(docs.select("doc_id", "text")), queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mixture", order_by_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``; what each one keeps is written to the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, tables)
        if number == len(STAGES):
            return result
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
