"""Audit overlap between corpus filters, using sorted posting lists to count what each removes in every order.

Texts are scanned once (`evaluate_filters`), and the results are indexed as one list of failing documents per filter,
part and id range (`build_postings`). What a filter removes depends only on the *set* of preceding filters, so
`audit_orders` merges lists once per set rather than once per permutation, and shuffles only the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from adstrata.functions.arrays import split_batch_by
from adstrata.functions.vectors import nested_literal
from adstrata.llm.batches import changes, list_column, map_texts, struct_column
from adstrata.llm.frames import WORD_PATTERN, text_or_empty, with_struct_fields
from adstrata.llm.postings import difference, union
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import create_local_df, write_aside

# Seven filters have 5,040 permutations, which produce 35,280 report rows per part.
MAX_FILTERS = 7


def default_filters() -> dict[str, Column]:
    """Return filters for low word count (A), low distinct-word ratio (B), excess capitals (C) and markup or spam (D)."""
    # Avoid regexp_count, which would allocate a separate object for every match.
    uppercase_count = (
        octet_length("text") - octet_length(regexp_replace("text", "[A-Z]+", ""))
    ).cast("bigint")
    return {
        "A": col("n_words") < 100,
        "B": 100 * col("n_distinct_words") < 80 * col("n_words"),
        "C": 100 * uppercase_count > 10 * length("text").cast("bigint"),
        "D": col("text").rlike("[#$%&*|]"),
    }


def evaluate_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: str,
    copy_filter: str | None = None,
) -> DataFrame:
    """Return each row's ``part``, ``doc_id`` and a ``fails`` struct with one boolean per filter.

    A filter is a predicate that is true for failing rows. It can use ``text`` (null is read as empty), the ``words``
    array, and the counts ``n_words`` and ``n_distinct_words``. A null result counts as a pass, and a null part
    becomes ''. ``copy_filter`` names an additional exact-duplicate filter, which a row fails if a row with a smaller
    doc_id in any part has the same text. A null doc_id therefore never fails it. Fully duplicated rows are all
    counted and get the same result.

    Derived columns are computed only if a filter uses them. Counting words takes up to 15 times a long text's size
    in a Python worker. ``words``, which `default_filters` avoids, takes about 100 bytes of executor heap per word.
    """
    with_counts = with_struct_fields(
        docs,
        map_texts(
            docs, _count_words, "struct<n_words: bigint, n_distinct_words: bigint>"
        ),
    )
    tokenised = with_counts.withColumn("text", text_or_empty()).withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    failure_flags = struct(
        *(
            coalesce(predicate, lit(False)).alias(name)
            for name, predicate in filters.items()
        )
    )
    output_columns = [
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        "doc_id",
        failure_flags.alias("fails"),
    ]
    if copy_filter is None:
        return tokenised.select(*output_columns)
    filter_results = write_aside(
        tokenised.select(*output_columns, unhex(sha2("text", 256)).alias("digest"))
    )
    id_bounds = filter_results.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    with_first_id = filter_results.join(
        prepare_unsized_lookup(id_bounds.where("first_id < last_id").drop("last_id")),
        "digest",
        "left",
    )
    is_duplicate = expr("(first_id < doc_id) IS TRUE").alias(copy_filter)
    return with_first_id.select(
        "part", "doc_id", struct("fails.*", is_duplicate).alias("fails")
    )


def with_label_flags(
    filter_results: DataFrame, labels: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a ``marks`` struct flagging each condition met by any ``labels`` row with the same non-null doc_id."""
    flags = struct(
        *(bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    return filter_results.join(
        prepare_unsized_lookup(labels.groupBy("doc_id").agg(flags.alias("marks"))),
        "doc_id",
        "left",
    )


def build_postings(filter_results: DataFrame) -> DataFrame:
    """Build one row per ``part`` and id range, with the range's ascending ``doc_ids`` and its posting lists.

    ``fails`` and the optional ``marks`` hold a sorted list per filter or label flag. Postings are indices into
    ``doc_ids``, so duplicate and null ids stay distinct. A range spans at most one Arrow batch, regardless of part size.
    """
    flag_columns = [
        name for name in ("fails", "marks") if name in filter_results.columns
    ]
    schema = (
        StructType()
        .add("part", "string")
        .add("doc_ids", ArrayType(filter_results.schema["doc_id"].dataType))
    )
    for column in flag_columns:
        schema.add(
            column,
            StructType(
                [
                    StructField(name, ArrayType(IntegerType()))
                    for name in _struct_field_names(filter_results, column)
                ]
            ),
        )

    def to_posting_lists(flags: pa.StructArray) -> pa.Array:
        true_indices = (
            np.flatnonzero(field.fill_null(False)).astype(np.int32)
            for field in flags.flatten()
        )
        return struct_column(
            **{
                name: list_column([0, len(indices)], indices)
                for name, indices in zip(flags.type.names, true_indices)
            }
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in (
            group for batch in batches for group in split_batch_by(batch, "part")
        ):
            posting_lists = {
                column: to_posting_lists(rows[column]) for column in flag_columns
            }
            yield pa.record_batch(
                {
                    "part": [part],
                    "doc_ids": list_column([0, len(rows)], rows["doc_id"]),
                    **posting_lists,
                }
            )

    with_row_ids = write_aside(
        filter_results.select(
            "part", "doc_id", *flag_columns, monotonically_increasing_id().alias("row")
        )
    )
    partitioned = with_row_ids.repartitionByRange(
        "part", "doc_id", "row"
    ).sortWithinPartitions("part", "doc_id", "row")
    return partitioned.mapInArrow(index_batches, schema)


def get_removed_documents(
    postings: DataFrame, filter_name: str, after: Sequence[str] = ()
) -> DataFrame:
    """Return the ``part`` and ``doc_id`` of documents that a filter removes once the ``after`` filters have run."""

    def find_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_range in _iter_id_ranges(batches):
            posting_lists = _get_posting_lists(id_range, "fails")
            removed = difference(
                posting_lists[filter_name],
                union(posting_lists[prior_filter] for prior_filter in after),
            )
            doc_ids = id_range["doc_ids"].values.take(removed)
            yield pa.record_batch(
                {"part": pa.repeat(id_range["part"], len(removed)), "doc_id": doc_ids}
            )

    doc_id_type = postings.schema["doc_ids"].dataType.elementType
    return postings.mapInArrow(
        find_removed, StructType().add("part", "string").add("doc_id", doc_id_type)
    )


def audit_orders(postings: DataFrame, separator: str = "") -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including rows with zero counts.

    Counts documents that are ``kept`` after the step, ``removed`` by it, and ``redundant`` (failing its filter but
    removed earlier); ``<mark>_lost`` counts the removed documents with that label flag. Two columns describe the
    step's filter independently of order: ``unique_fails`` counts documents that fail only this filter, and
    ``shapley`` sums its removals over all permutations, which is its Shapley value times the number of permutations.
    Empty input produces an empty result.
    """
    filters = _struct_field_names(postings, "fails")
    lost_columns = [f"{flag}_lost" for flag in _struct_field_names(postings, "marks")]
    if (num_filters := len(filters)) > MAX_FILTERS:
        raise ValueError(
            f"more than {MAX_FILTERS} filters have too many orders to list"
        )
    metrics = ["kept", "removed", "redundant", *lost_columns]
    columns = ["earlier", "applied", *metrics]
    schema = ", ".join(["part string", *(f"`{name}` bigint" for name in columns)])
    step_counts = postings.mapInArrow(partial(_compute_step_counts, columns), schema)
    totals = step_counts.groupBy("part", "earlier", "applied").agg(
        *(F.sum(f"`{name}`").alias(name) for name in metrics)
    )

    filter_window = Window.partitionBy("part", "applied")
    num_earlier = bit_count("earlier")
    permutation_counts = nested_literal(
        [
            math.factorial(n) * math.factorial(num_filters - 1 - n)
            for n in range(num_filters)
        ],
        "array<bigint>",
    )
    unique_fails = F.sum(when(num_earlier == num_filters - 1, col("removed"))).over(
        filter_window
    )
    shapley = F.sum(get(permutation_counts, num_earlier) * col("removed")).over(
        filter_window
    )
    steps = [
        (
            separator.join(filters[i] for i in order),
            step + 1,
            sum(1 << i for i in order[:step]),
            order[step],
        )
        for order in permutations(range(num_filters))
        for step in range(num_filters)
    ]
    steps_df = create_local_df(
        postings.sparkSession,
        steps,
        "filter_order string, step int, earlier bigint, applied bigint",
    )
    output_columns = [
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *lost_columns,
        "shapley",
    ]
    metrics_df = totals.withColumns({"unique_fails": unique_fails, "shapley": shapley})
    return metrics_df.join(broadcast(steps_df), ["earlier", "applied"]).select(
        *(f"`{name}`" for name in output_columns)
    )


def _count_words(texts: pa.Array) -> pa.Array:
    """Count the total and distinct words in each text. Words are compared by value, not by hash."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    offsets = tokens.offsets.to_numpy()
    encoded = tokens.values.dictionary_encode()
    doc_token_keys = np.repeat(np.arange(len(texts)) << 32, np.diff(offsets))
    doc_token_keys |= encoded.indices.to_numpy()
    doc_token_keys.sort()
    distinct_counts = np.diff(
        np.searchsorted(np.flatnonzero(changes(doc_token_keys)), offsets)
    )
    # Splitting a text with no words yields one empty token.
    has_words = pc.not_equal(pc.list_element(tokens, 0), "").cast("int64").to_numpy()
    return struct_column(
        n_words=has_words * np.diff(offsets),
        n_distinct_words=has_words * distinct_counts,
    )


def _struct_field_names(df: DataFrame, column: str) -> list[str]:
    return df.schema[column].dataType.names if column in df.columns else []


def _iter_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (id_range for batch in batches for id_range in batch.to_struct_array())


def _get_posting_lists(id_range: pa.StructScalar, column: str) -> dict[str, np.ndarray]:
    return {
        name: indices.values.to_numpy()
        for name, indices in id_range.get(column, {}).items()
    }


def _compute_step_counts(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document counts for each id range, set of ``earlier`` filters (as a bitmask) and remaining filter."""
    for id_range in _iter_id_ranges(batches):
        posting_lists, num_docs = list(
            _get_posting_lists(id_range, "fails").values()
        ), len(id_range["doc_ids"])
        label_masks = [
            np.bincount(indices, minlength=num_docs)
            for indices in _get_posting_lists(id_range, "marks").values()
        ]
        rows = []
        for earlier_mask in range(2 ** len(posting_lists) - 1):
            already_removed = union(
                indices
                for filter_index, indices in enumerate(posting_lists)
                if earlier_mask >> filter_index & 1
            )
            for filter_index, indices in enumerate(posting_lists):
                if not earlier_mask >> filter_index & 1:
                    removed = difference(indices, already_removed)
                    num_kept = num_docs - len(already_removed) - len(removed)
                    num_redundant = len(indices) - len(removed)
                    rows.append(
                        (
                            earlier_mask,
                            filter_index,
                            num_kept,
                            len(removed),
                            num_redundant,
                            *(mask[removed].sum() for mask in label_masks),
                        )
                    )
        yield pa.record_batch(
            [pa.repeat(id_range["part"], len(rows)), *np.array(rows).T],
            ["part", *columns],
        )
