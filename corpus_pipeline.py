"""From raw documents to the token ids of a training mix.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder must contain ``documents.parquet`` and ``labels.parquet``. Each stage reads the full
output of the previous one and is materialized as Parquet before the next starts. All stages but the
last preserve their input columns. See each operator for its null, empty and duplicate row handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillbook.llm.bpe import encode_documents
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.mixing import mix_sources, assign_cyclic_weights
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality import drop_low_quality, train_quality
from tillbook.llm.queries import MIX_OPTIONS, SOURCE_WEIGHTS, table, vocabulary
from tillbook.session import materialize, materialized, get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality model."""
    return drop_low_quality(docs, train_quality(docs, table(spark, data_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target share of words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, verifying the decoding round trip."""
    encoded_df = encode_documents(docs, vocabulary("tiktoken"), verify=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Only the final output stays on disk."""

    def run_from_stage(stage_index: int, docs: DataFrame) -> DataFrame:
        _, stage = STAGES[stage_index]
        if stage_index == len(STAGES) - 1:
            return materialize(stage(spark, docs, data_dir))
        with materialized(stage(spark, docs, data_dir)) as stage_df:
            return run_from_stage(stage_index + 1, stage_df)

    return run_from_stage(0, table(spark, data_dir, "documents"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the documents and their labels")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data).write.parquet(arguments.output)
