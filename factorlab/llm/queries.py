"""Jobs that run the text operators over the tables of a dataset folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import alignment, exact_dedup, html_text, jaccard, leaks, lm_scores, pii, quality, segmentation, sharding, urls
from factorlab.llm.labelled_urls import UNWANTED, WANTED
from factorlab.llm.rows import field, text_of
from factorlab.session import new_output_dir
from factorlab.sinks.tables import write_result

SHARDS = 40
QUALITY_THRESHOLD = 0.3
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def fold_of(id_col: str) -> Column:
    """One of five folds, by a checksum of the identifier's text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as 40 shards in random order; returns each one's shard and slot."""
    docs = documents(spark, base).select("doc_id", "text")
    out = sharding.write_shards(docs, new_output_dir(spark, "shards"), SHARDS)
    text = text_of("text")
    return out.select(
        field("doc_id").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the document of equal text that stays."""
    marked = exact_dedup.mark_copies(documents(spark, base).select("doc_id", "text"))
    return marked.select(field("doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the probability of good quality; a fifth of the labels is held out."""
    fold = fold_of("doc_id")
    docs = documents(spark, base).select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(fold != 0)
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select(field("doc_id").alias("doc_id"), "score").select(
        "doc_id", (fold == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Per document, counts and a digest of the rules' matches, and all spans to redact."""
    docs = documents(spark, base).select("doc_id", "text")
    found = pii.find(docs, pii.fit(docs))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in pii.KINDS]
    return found.select(
        field("doc_id").alias("doc_id"), *counts,
        F.sha2(F.expr(joined.format("base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its group over links of 0.9 similarity on three-word shingles."""
    docs = documents(spark, base).select("doc_id", "text")
    return jaccard.link_groups(docs, size=3, percent=90).select(
        field("doc_id").alias("doc_id"), "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each pair of a document and a benchmark item found in it."""
    docs = documents(spark, base).select("doc_id", "text")
    found = leaks.find(docs, spark.read.parquet(f"{base}/benchmark.parquet"), leaks.fit(docs))
    return found.select(field("doc_id").alias("doc_id"), F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    found = html_text.extract(pages)
    return found.select(field("page_id").alias("page_id"), field("url").alias("url"), F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starter table of labelled URLs: url, blocked."""
    return spark.createDataFrame([(u, 0) for u in WANTED] + [(u, 1) for u in UNWANTED], "url string, blocked int")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether to read each web page, by rules or else by a model of URLs."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    judged = urls.judge(pages, urls.fit(labelled_urls(spark)), URL_RULES)
    return judged.select(field("page_id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its log10 probability; a fifth of the documents is held out of training."""
    docs = documents(spark, base).select("doc_id", "text")
    scored = lm_scores.score(docs, docs.where(fold_of("doc_id") != 1), ["doc_id"])
    return scored.select(field("doc_id").alias("doc_id"), "*").select(
        "doc_id", (fold_of("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vocabulary() -> segmentation.Vocabulary:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return segmentation.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sampled segmentations of every document, one row each; empty texts have one without pieces.

    ``restored`` tells whether the pieces decode to the document's text.
    """
    return segmentation_rows(segmentation.encode(documents(spark, base).select("doc_id", "text"), vocabulary()))


def segmentation_rows(encoded: DataFrame) -> DataFrame:
    """One row for each segmentation."""
    rows = encoded.select(field("doc_id").alias("doc_id"), F.posexplode_outer("segmentations").alias("place", "s"))
    return rows.select("*", F.size("s.pieces").alias("n_pieces"), "s.*").drop("s").withColumn("restored", F.coalesce("restored", F.lit(True)))


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how its byte-level and SentencePiece tokens align, and how common the linked pairs are."""
    docs = documents(spark, base).select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    groups = F.array_join(F.transform("aligned.groups", lambda g: F.concat(
        F.array_join(g["first"].cast("array<string>"), ","), F.lit("|"), F.array_join(g["second"].cast("array<string>"), ","))), ";")
    rows = write_result(spark, aligned.select(
        F.monotonically_increasing_id().alias("row"), field("doc_id").alias("doc_id"),
        *[F.col(f"aligned.{side}").cast("long").alias(name) for side, name in (("n_first", "n_a"), ("n_second", "n_b"))],
        F.size("aligned.groups").cast("long").alias("n_groups"),
        F.when(F.size("aligned.groups") > 0, F.sha2(groups.cast("binary"), 256)).otherwise("").alias("groups_sha256"),
        "aligned.links"), "alignments")
    pairs = write_result(spark, alignment.count_pairs(rows), "token_pairs")
    support = alignment.support(rows, pairs, "row")
    return rows.join(support, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
