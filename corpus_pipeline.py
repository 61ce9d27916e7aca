"""From raw documents to a training mix in token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last returns rows of ``docs`` with all columns unchanged, regardless of
their names. Empty input produces an empty result, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.decontamination import find_benchmark_matches, drop_contaminated
from changeflow.llm.language_id import filter_by_language_score
from changeflow.llm.mixing import resample_documents
from changeflow.llm.queries import (
    export_tokens,
    fit_corpus_language_model,
    read,
    build_training_mix,
)
from changeflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from changeflow.runtime import (
    materialize,
    ensure_parallelism,
    scratch_path,
    scratch_scope,
    session_builder,
)

OUTPUT_SETTING = "spark.changeflow.tokenOutput"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose most likely corpus language has a probability above 0.5.

    Null texts and texts without letters are dropped. A row's ``lang`` may be null, but if there are
    no labeled rows to train on, all rows are dropped. Duplicate rows get the same result.
    """
    return filter_by_language_score(
        ensure_parallelism(docs), fit_corpus_language_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster connected by SimHash Hamming distances of at most 3.

    Null and blank texts form one cluster. Duplicate rows are kept once. Rows without an id are kept.
    """
    return drop_near_duplicates(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows that share an id, even null, are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each zero, one or two times.

    Null counts as a separate source. Texts without words are dropped. Duplicate rows are sampled
    the same number of times.
    """
    return resample_documents(docs, build_training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each row's location and checksum.

    Files are written to the directory set by ``OUTPUT_SETTING``, defaulting to shared scratch space.
    Duplicate rows are written consecutively. Null and empty texts produce only the end token id.
    """
    output_dir = spark.conf.get(OUTPUT_SETTING, None) or scratch_path(spark, "tokens")
    return export_tokens(docs, output_dir)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    spark = session_builder("corpus").config(OUTPUT_SETTING, args.output).getOrCreate()
    with scratch_scope(spark):
        token_index = run(spark, args.tables)
        token_index.selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
