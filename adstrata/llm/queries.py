"""Predefined corpus queries. Each applies one operator to a full table and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from adstrata.llm import (
    filter_audit,
    language,
    mixing,
    packing,
    quality,
    secret_scan,
    warc,
)
from adstrata.llm.embedding_duplicates import find_embedding_duplicates
from adstrata.llm.frames import read_table, text_or_empty
from adstrata.llm.lsh_forest import find_near_duplicates
from adstrata.llm.passages import remove_repeated_passages
from adstrata.llm.tokens import Encoder, count_tokens
from adstrata.runtime import new_scratch_path, store_with_observed_metric, write_aside

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def load_default_encoder(folder: str | None = None) -> Encoder:
    """Load the tokenizer for these queries from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return Encoder.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""
    secrets = col("secrets")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter(
        secrets, lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and which rule rejects it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = write_aside(quality.with_statistics(docs).drop("text"))
    rules = quality.learn_quality_rules(statistics, read_table(spark, folder, "labels"))
    return quality.with_quality_decisions(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    mix = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document repeats a 50-byte passage from an earlier one, with a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read back, verify and report each record."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    record_metadata = warc.read_archives(spark, archive_path).drop("payload", "headers")
    records, n_corrupt = store_with_observed_metric(
        record_metadata, "count(problem)", write_aside
    )
    if n_corrupt:
        raise OSError(f"{n_corrupt} records in {archive_path} were damaged")
    return warc.resolve_revisits(records).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count, its connected component, and whether it is the component's representative.

    Vectors are linked within the same label, at a cosine similarity threshold of 0.93.
    """
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings")
    ).selectExpr(
        "vec_id", "n_links", "class_id AS component_id", "vec_id <=> class_id AS kept"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum instead of token IDs."""
    pieces = packing.split_into_pieces(
        read_table(spark, folder, "documents"),
        load_default_encoder(),
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(pieces.drop("ids"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence capacity."""
    return count_tokens(
        read_table(spark, folder, "documents"), load_default_encoder()
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > packing.SEQUENCE_CAPACITY).alias("over_limit"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what four text filters and exact deduplication remove per language, for all 120 orderings."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    results = filter_audit.evaluate_filters(
        docs, filter_audit.default_filters(), part="lang", copy_filter="E"
    )
    labeled = filter_audit.with_label_flags(
        results, labels, {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    )
    return filter_audit.audit_orders(filter_audit.build_postings(labeled))
