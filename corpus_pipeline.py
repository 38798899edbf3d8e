"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. See the operators in ``pledgelake.llm`` for how nulls, empty and long texts, duplicate
rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pledgelake.llm import exact_dedup, mixing, packing, quality, simhash
from pledgelake.llm.documents import is_held_out
from pledgelake.llm.settings import (
    END_OF_DOCUMENT,
    DEDUP_KEEP,
    RECIPE,
    SIMHASH,
    TOKENIZER_FILE,
    read_table,
)
from pledgelake.llm.tokens import tokenizer_path
from pledgelake.session import create_session
from pledgelake.sources.scratch import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is treated as empty.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are none, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return quality.drop_low_quality(
        docs,
        quality.train_quality_model(read_table(spark, sf_dir, "documents"), labels),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and treating null as empty. Keep one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep=DEDUP_KEEP)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the recipe's mixture, upsampling scarce documents 2x. A null language or source is treated as unlisted."""
    return mixing.sample_mixture(docs, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicate and empty ones, into segments of 2,048-token sequences, with token ids."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT)


STAGES = [
    ("quality", keep_prose),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(create_session(), args.data)).write.parquet(
        args.output
    )
