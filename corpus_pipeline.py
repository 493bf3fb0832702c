"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains documents.parquet and benchmark.parquet. Each stage is materialized as Parquet and
read back by the next, so losing an executor only reruns tasks of the current stage. All stages but
the last preserve the input columns. Every stage accepts an empty DataFrame and processes texts of
any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import SMALL_ARROW_BATCH_CONF
from clickmill.llm.contamination import drop_contaminated
from clickmill.llm.near_duplicates import drop_near_duplicates
from clickmill.llm.personal_data import redact_personal_data
from clickmill.llm.quality import drop_low_quality
from clickmill.llm.tokens import encode_texts
from clickmill.session import RECOMMENDED_CONF, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and per-source outliers."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster: Jaccard >= 0.8 on five-word shingles."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half or more of a benchmark item. Null texts are kept."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute n_chars if present. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and decoded-text SHA-256. Null text yields no tokens."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    return encode_texts(docs, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus")
        .config(map=RECOMMENDED_CONF)
        .getOrCreate()
    )
    run(session, arguments.tables).write.parquet(arguments.output)
