"""The preparation steps over the tables of one folder, each as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (decontamination, embeddings, jaccard, languages, main_text, negatives, periodic, personal_data,
                          quality, tokens, toxicity, url_rules)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(column: str, folds: int):
    """The group that a row belongs to by its id, for keeping some rows out of training."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the four numbered and addressed kinds, and all spans."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                             spans_column="found", keep=["doc_id"])
    basic = personal_data.KINDS[:4]
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in basic]
    base = personal_data.span_text(F.filter("found", lambda s: s["kind"].isin(*basic)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        personal_data.span_text(F.col("found")).alias("spans"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether the document is to be rejected."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, toxicity.severity_grades(read(spark, tables_dir, "labels")))
    return toxicity.score_severity(docs, model, keep=["doc_id"]).withColumn(
        "rejected", F.col("toxic_chance") >= toxicity.REJECT_CHANCE)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark, and the items found."""
    found = decontamination.find_contamination(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                               read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, by a model fitted without a fifth of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return quality.score_quality(docs, quality.fit_quality(docs, labels), keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors that are nearly the same, among those with one label."""
    return embeddings.near_duplicates(read(spark, tables_dir, "embeddings"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    coded = tokens.encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                decoded_column="decoded", keep=["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, by its URL."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    rules = url_rules.mine_rules(pages, url_rules.bad_pages(read(spark, tables_dir, "labels")))
    return url_rules.judge_urls(pages, rules)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word sequences."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard.similar_texts(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, by a model fitted without a third of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(fold("doc_id", 3) != 1))
    return languages.find_languages(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every document, its number of periodic runs, the one with most rounds, and digests of all runs and of the collapsed text."""
    found = periodic.find_runs(docs, collapsed_column="collapsed", keep=["doc_id"])
    # Of two quotients, the greater one has the greater product with the other's period; ties go to the first run.
    best = F.expr("""aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))""")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = main_text.extract_main_text(read(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
