"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output. Texts are processed in
full; see `adstrata.llm` for the memory cost of very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from adstrata.llm import language, mixing, packing
from adstrata.llm.frames import read_table, unused_column_name
from adstrata.llm.lsh_forest import drop_near_duplicates
from adstrata.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHT_CYCLE,
    load_default_encoder,
)
from adstrata.llm.secret_scan import redact_secrets
from adstrata.runtime import write_aside


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled rows and drop documents where no language reaches 50% probability.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and identical rows are reduced to one. Texts without words are never deduplicated.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text length changed.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    original_length_col = unused_column_name(docs)
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; replicated documents keep their doc_id.

    Null is treated as a separate source. Texts without words are included exactly once.
    """
    return mixing.materialise_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, treating copies independently, and return one row per piece.

    Each row holds its token ids; use `packing.assemble_sequences` to get one row per sequence. A null or empty
    text produces only the end-of-document id.
    """
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs, load_default_encoder(), END_OF_DOCUMENT_ID)
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_aside(stage(spark, docs, sf_dir))
    return docs
