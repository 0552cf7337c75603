"""Corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (contamination, fingerprints, language_id, language_model, line_chunks, manifest, mixing,
                          near_duplicates, ranked_search, repeats, secrets, toxicity, url_rules)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Fitted to the labelled documents outside fold 1 of 3."""
    known = _table(spark, folder, "documents").where(_fold("doc_id", 3) != 1)
    return toxicity.train(known, _table(spark, folder, "labels"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its fold was held out of training."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder),
                                     keep=["doc_id"])
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where they are."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] != "model")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES, keep=["page_id"])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus, weighted 3:1:2 by source, takes of every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=[3, 1, 2], total_share=1.5, most=2,
                               keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                        window=13, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    found = fingerprints.compare_with_edited(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many were removed."""
    return line_chunks.drop_repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one to keep of each."""
    found = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    found = repeats.remove_repeated_bytes(_table(spark, folder, "documents"), keep=["doc_id"])
    kept = F.length("kept").cast("long")
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of the documents outside fold 2 of 7."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 7) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document against one root digest; a seventh is checked with a wrong ``n_chars``, which shows."""
    tampered = F.when(_fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = manifest.prove_rows(_table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                                {"n_chars": tampered})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every document, by the spelling of the documents outside fold 2 of 4."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = language_id.identify_languages(docs, language_id.train(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
