"""Corpus queries: each operator applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import byte_bpe, collocations, decontamination, language, masked_lm, near_duplicates
from cadence.llm import quality_rules, secrets, similar_sets, token_files, toxicity, weak_labels, whitening
from cadence.llm import text as tx


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the rest of the labelled ones."""
    docs = tx.documents(spark, data_dir).withColumn("held_out", tx.held_out())
    model = language.fit_languages(docs.where(~F.col("held_out")))
    found = language.identify_language(docs, model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model of the labelled documents outside the held-out fifth."""
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~tx.held_out()).dropna()
    return toxicity.fit_toxicity(tx.join_by_size(docs.select("doc_id", "text"), marks, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = tx.documents(spark, data_dir)
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", tx.held_out()), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those found by form alone, and all spans."""
    found = secrets.find_secrets(tx.documents(spark, data_dir))
    base = F.filter("secrets", lambda s: s["kind"] != "linked")
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("secrets")).alias("spans"),
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = quality_rules.apply_quality_rules(tx.documents(spark, data_dir))
    return judged.select("doc_id", "stats.*", "base_failed", "kept", "log_perplexity")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(tx.documents(spark, data_dir), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, exactly or edited, with the item and the alignment's score."""
    found = decontamination.find_benchmark_passages(tx.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token count of every document, with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.decode(byte_bpe.encode(tx.documents(spark, data_dir)))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files and read them back: place, count and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_digests(token_files.write_token_files(tx.documents(spark, data_dir), tokenizer, end_id=2))


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = tx.documents(spark, data_dir)
    scored = masked_lm.score_masked(docs, masked_lm.fit_masked(docs))
    return scored.select("doc_id", "log_likelihood", "n_words", (F.col("log_likelihood") / F.greatest("n_words", F.lit(1))).alias("mean_log_likelihood"))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the agreement of heuristics."""
    docs = tx.documents(spark, data_dir)
    return weak_labels.score_quality(docs, weak_labels.fit_quality(docs)).select("doc_id", "score", "kept")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.mine_collocations(tx.documents(spark, data_dir), least=30, top=2000, max_words=4, absorbed=80)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the first four principal components."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=4)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under links between sets of 3-word shingles that overlap in 85 percent."""
    return similar_sets.similar_documents(tx.documents(spark, data_dir), shingle=3, similarity=85)
