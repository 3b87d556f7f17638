"""Clean a document table for training a language model, in stages.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the columns of the ``documents`` table; the last one returns their
tokens.  ``run`` writes every stage's result to the session's shared folder and
reads it back for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import byte_bpe, decontamination, near_duplicates, queries, secrets, toxicity
from cadence.llm import text as tx
from cadence.session import run_folder


def _apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns packed into one, so that no result can take the name of a column."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``found`` with the columns of ``docs``."""
    return found.select([F.col(c) if c in ("doc_id", "text") else F.col(f"_others.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, does not reject."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _whole(toxicity.score_toxicity(_apart(docs), model).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most four differing bits."""
    return _whole(near_duplicates.drop_near_duplicates(_apart(docs), shingle=4, max_bits=4), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, neither exactly nor edited."""
    found = decontamination.find_benchmark_passages(_apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _whole(found.where(F.size("leaks") == 0), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(secrets.find_secrets(_apart(docs)))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
    return _whole(masked.withColumn("_others", F.col("_others").withField("n_chars", n_chars)), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document: ``doc_id``, ``ids``, ``n_tokens`` and a digest of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "text"))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs, folder = tx.documents(spark, sf_dir), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
