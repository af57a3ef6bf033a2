"""Convert raw documents to token ids in five stages, each reading the previous stage's output.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the corpus, its
labels and its benchmark. All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm.byte_bpe import load_default_codec, with_token_ids
from quayside.llm.corpus import read_table
from quayside.llm.decontamination import decontaminate
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.memory import limit_arrow_batch_size
from quayside.llm.toxicity import fit_corpus_model, drop_toxic
from quayside.session import build_session
from quayside.sources.scratch import new_scratch_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null and empty texts are kept.

    As the first stage, this also limits the Arrow batch size for the whole pipeline.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_corpus_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, then drop documents left blank and recompute
    `n_chars`. Texts that were already null or blank, and rows without an id, are kept.
    """
    length_cols = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return drop_repeated_lines(docs).withColumns(length_cols)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates. Texts without
    words and rows without an id are not deduplicated."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null and empty texts produce no tokens."""
    return with_token_ids(docs, load_default_codec(spark)).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokenised corpus. Each stage's output is materialised in shared
    scratch storage, so losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
