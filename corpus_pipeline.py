"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage's output is materialized as Parquet and read by the next. All stages but the last
preserve their input columns, regardless of name. Every stage treats null text as empty, processes
long text without truncation, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillsift.llm import exact_dedup, mixing, packing, simhash, toxicity
from tillsift.llm.corpus import read_corpus, row_order
from tillsift.runtime.scratch import new_scratch_path, scratch_scope
from tillsift.sources.tables import replace_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop rows scoring 0.5 or more.

    Only the text is scored, so duplicate rows get the same result and nulls in other columns have
    no effect.
    """
    return toxicity.train_corpus_model(spark, sf_dir).without_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest id.

    Null ids sort last, identical rows are deduplicated, and all blank texts count as duplicates.
    """
    return exact_dedup.remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Null ids sort last, identical rows are deduplicated, and blank text has fingerprint zero.
    """
    return simhash.remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, including the null source, by tempered weights and drop surplus rows.

    Empty text counts as one character. Duplicate rows and null ids are scheduled like other rows.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ids and assign each piece a sequence id and offset.

    Ascending sequence ids follow the mix order, one batch of pieces at a time. Empty text yields a
    single end token and long text yields multiple pieces. Duplicate rows and null ids are retained.
    """
    return packing.pack_in_order(docs, row_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = replace_table(stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
