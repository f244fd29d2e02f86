"""Turns a table of raw documents into token ids for training.

Toxic documents go first, then all but one of each group of near copies, then
documents with benchmark passages.  Personal data is masked in what remains,
and the texts are encoded.  Each stage takes the previous one's documents,
stored as Parquet, and returns the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, jaccard, personal_data, tokens, toxicity
from postlens.storage import fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents unlikely to be toxic, by a model fitted on the labels of the tables folder."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_severity(docs, toxicity.severity_grades(labels))
    source = docs.select(F.col("text"), F.struct("*").alias("_document"))
    scored = toxicity.score_severity(source, model, keep=["_document"])
    return scored.where(F.col("toxic_chance") < toxicity.REJECT_CHANCE).select("_document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its five-word sequences: the one with the lowest id.

    Texts are told apart by id and content, so one that shares its id with a
    near copy stays.  Of rows that repeat both, one stays.  Documents without
    an id stay.
    """
    marked = docs.where("doc_id is not null").withColumn("_text", F.xxhash64("text"))
    groups = jaccard.similar_texts(marked, words=5, percent=80, keep=("_text",)).where("group_id is not null")
    first = groups.groupBy("group_id").agg(F.min(F.struct("doc_id", "_text")).alias("first"), F.count("*").alias("n"))
    copies = (groups.join(first.where("n > 1"), "group_id").where("struct(doc_id, _text) != first")
              .select("doc_id", "_text").distinct())
    kept = marked.join(copies, ["doc_id", "_text"], "left_anti").dropDuplicates(["doc_id", "_text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    source = docs.select(F.col("text"), F.struct("*").alias("_document"))
    found = decontamination.find_contamination(source, benchmark, keep=["_document"])
    return found.where("not contaminated").select("_document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return masked.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, the piece ids of each document, and their number."""
    coded = tokens.encode_texts(docs.select("doc_id", "text"), keep=["doc_id"])
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("decontamination", drop_contaminated),
          ("personal data", mask_personal_data), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over the documents table of ``sf_dir``; each result is stored in the cluster's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
