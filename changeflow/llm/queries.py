"""Predefined queries built on the corpus operators, each taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from changeflow.llm.batches import text_bytes
from changeflow.llm.decontamination import find_benchmark_matches, contamination_report
from changeflow.llm.exact_dedup import find_exact_duplicates
from changeflow.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from changeflow.llm.mixing import DataMixture, mix_sources
from changeflow.llm.simhash import find_near_duplicates
from changeflow.llm.substring_dedup import remove_duplicate_substrings
from changeflow.llm.token_counts import count_tokens
from changeflow.llm.token_files import read_token_files, write_token_files
from changeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from changeflow.llm.url_filter import classify_urls
from changeflow.runtime import ensure_parallelism, scratch_path

TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
EOS_TOKEN_ID = 0
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and locate toxic spans, holding out a third of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(ensure_parallelism(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the largest id with identical text."""
    return find_exact_duplicates(read(spark, data_dir, "documents"), keep_largest=True)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to token files and read back each document's offset and checksum."""
    return export_tokens(
        read(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document by deduplicating 100-byte substrings."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), width=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (Hamming distance up to 3)."""
    docs = read(spark, data_dir, "documents")
    components = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    classified = classify_urls(
        read(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mixture samples from each document."""
    return build_training_mix(read(spark, data_dir, "documents")).usage


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read(spark, data_dir, "documents")
    return contamination_report(
        docs, find_benchmark_matches(docs, read(spark, data_dir, "benchmark"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over the context limit."""
    return count_tokens(ensure_parallelism(read(spark, data_dir, "documents"))).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    return identify_languages(
        ensure_parallelism(docs), fit_corpus_language_model(docs)
    ).select("doc_id", _in_fold(0, of=5).alias("held_out"), "lang_pred", "score")


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the corpus, excluding the held-out fifth."""
    return fit_language_model(docs.where(~_in_fold(0, of=5)))


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Sample 150% of the corpus, cycling source weights 3, 1, 2, with at most two epochs each."""
    return mix_sources(docs, (3, 1, 2), volume=1.5, max_epochs=2)


def export_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write token files, and read back each row's ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_files(docs, path, end_id=EOS_TOKEN_ID)
    stored = read_token_files(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
