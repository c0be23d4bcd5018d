"""Reader for the report's CSV export, whose files vary in column order, column count and data quality.

Spark's CSV source applies one header to all files, cannot distinguish too few fields from too many, and reads
a file with quoted line breaks in a single task. The text is therefore split into records first (`csv_records`)
and materialized once. Each record is then parsed with ``from_csv`` and mapped to columns using its file's header.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    from_csv,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.types import LongType

from adstrata.functions.text import ascii_lower, to_whole_number
from adstrata.functions.vectors import map_lookup
from adstrata.operators import joins
from adstrata.runtime import store_with_observed_metric
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.csv_records import parse_split_records, parse_file_records
from adstrata.sources.files import CSV_DIALECT, get_size_bytes

# Strings treated as null, in addition to the empty field.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TASK_BYTES = 64 << 20

_BYTE_ORDER_MARK = "\ufeff"
_HEAD_BYTES = 200
_IS_REJECTED = "unclosed OR field_count > header_fields"
# Outside quotes, from_csv treats this code point as a line terminator.
_PARSER_LINE_END = "\uffff"
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
_EXPECTED_COLUMNS = {source: schema.names for source, schema in REPORT_SOURCES.items()}


class SourceLayout(NamedTuple):
    """A source's maximum header field count and the expected columns present in at least one of its files."""

    width: int
    columns: list[str]


class Export(NamedTuple):
    """A CSV export split into records.

    ``files`` has one row per file: ``file``, ``source_name`` and the normalized ``header``. ``records`` has one
    row per data record: the raw ``record``, its ``field_count``, an ``unclosed`` quote flag, its ``file``, that
    file's header field count (``header_fields``) and the header indices of the expected columns (``places``).
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_texts(cls, texts_df: DataFrame, only_headers: bool = False) -> Export:
        """Read an export from a table with one whole file per row: ``file_id``, ``source_name`` and ``csv_text``."""
        text = col("csv_text")
        text_without_bom = when(
            text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
        ).otherwise(text)
        files_df = texts_df.select(
            col("file_id").alias("file"), "source_name", text_without_bom.alias("text")
        )
        return cls._of_records(parse_file_records(files_df, only_headers))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, only_headers: bool = False
    ) -> Export:
        """Read ``.csv`` files of any size and number under a folder; see `infer_source_name` for naming rules."""
        # Spark's text source already strips the byte order mark.
        lines_df = spark.read.text(
            folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file",
            "'' AS source_name",
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        # Without coalescing, Spark would plan a task per few dozen small files, each writing a small output file.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            get_size_bytes(spark, folder) // TASK_BYTES,
        )
        return cls._of_records(
            parse_split_records(lines_df.coalesce(num_partitions), only_headers),
            infer_source_name(col("file")),
        )

    @classmethod
    def _of_records(cls, raw_df: DataFrame, source: Column | None = None) -> Export:
        """Parse each file's first record as its header and join the header metadata to the file's data records."""
        first_record = F.min(
            when(isnotnull("record"), struct("place", "record"))
        ).alias("head")
        headers_df = (
            raw_df.where("may_be_first")
            .groupBy("file", "source_name")
            .agg(first_record)
        )
        with_source_df = (
            headers_df
            if source is None
            else headers_df.withColumn("source_name", source)
        )
        headers_df, estimated_bytes = store_with_observed_metric(
            _with_header(with_source_df, col("head.record")),
            f"sum(octet_length(string(file)) + {_HEAD_BYTES})",
        )
        metadata_df = headers_df.selectExpr(
            "file", "source_name", "header_fields", "places", "head.place AS head_place"
        )
        # Both sides are materialized so that, above the broadcast limit, AQE can split a large file's skewed join key.
        join_hint = (
            "broadcast" if estimated_bytes <= joins.MAX_BROADCAST_BYTES else "merge"
        )
        records_df = (
            raw_df.where("record IS NOT NULL")
            .drop("source_name")
            .join(metadata_df.hint(join_hint), "file")
        )
        data_records_df = records_df.where("place > head_place").drop(
            "place", "may_be_first", "head_place"
        )
        return cls(headers_df.select("file", "source_name", "header"), data_records_df)

    def layouts(self) -> dict[str, SourceLayout]:
        """Return the layout of each report source that has files."""
        layouts_df = (
            _filter_report_sources(self.files)
            .select(
                "source_name",
                "header",
                explode_outer(array_intersect(_lookup_expected_columns(), "header")),
            )
            .groupBy("source_name")
            .agg(F.max(size("header")), collect_set("col"))
        )
        return {
            source: SourceLayout(
                width,
                [
                    name
                    for name in _EXPECTED_COLUMNS[source]
                    if name in available_columns
                ],
            )
            for source, width, available_columns in layouts_df.collect()
        }

    def accepted(self, source: str, width: int) -> DataFrame:
        """Parse a source's valid records into its declared schema, plus ``file``. Missing fields are null."""
        # Pad records from narrower files to a common width to avoid the parser's slow path for malformed input.
        padded = concat(
            _quote_unsafe_record(col("record")),
            expr(f"repeat(',', {width} + 1 - header_fields)"),
        )
        parsed = from_csv(
            padded, ", ".join(f"c{i} string" for i in range(width + 1)), CSV_DIALECT
        )
        null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
        values_sql = f"transform(places, i -> if(get(fields, i) IN ({null_tokens_sql}), NULL, get(fields, i))) AS picked"
        strings_df = (
            self.records.where((col("source_name") == source) & ~expr(_IS_REJECTED))
            .select("file", "places", parsed.alias("parsed"))
            .selectExpr("file", "places", "array(parsed.*) AS fields")
            .selectExpr("file", values_sql)
            .selectExpr(
                "file",
                *(
                    f"picked[{i}] AS {name}"
                    for i, name in enumerate(_EXPECTED_COLUMNS[source])
                ),
            )
        )
        long_columns = [
            column.name
            for column in REPORT_SOURCES[source]
            if column.dataType == LongType()
        ]
        return strings_df.withColumns(
            {name: to_whole_number(col(name)) for name in long_columns}
        )

    def rejected(self) -> DataFrame:
        """The records of report sources with more fields than their header or an unclosed quote, by ``file``."""
        rejected_df = _filter_report_sources(self.records).where(_IS_REJECTED)
        reason_sql = "if(unclosed, 'unclosed quote', 'too many fields') AS reason"
        return rejected_df.selectExpr(
            "file", "source_name", "header_fields", "field_count", "record", reason_sql
        )

    def header_audit(self) -> DataFrame:
        """Report, per source and column, how many files contain the column and how the load will handle it."""
        in_header_sql = "array_contains(header, column_name)"
        counts_df = (
            _filter_report_sources(self.files)
            .withColumn(
                "column_name",
                explode(array_union(_lookup_expected_columns(), "header")),
            )
            .groupBy("source_name", "column_name")
            .agg(
                count("*").alias("files_total"),
                expr(f"count_if({in_header_sql}) AS files_with_column"),
            )
            # Every file contributes a row per expected column, so the maximum count is the source's file count.
            .withColumn(
                "files_total",
                F.max("files_total").over(Window.partitionBy("source_name")),
            )
        )
        verdict = (
            when(
                ~array_contains(_lookup_expected_columns(), col("column_name")),
                "dropped",
            )
            .when(expr("files_with_column = files_total"), "kept")
            .when(expr("files_with_column = 0"), "missing")
            .otherwise("partial")
        )
        return counts_df.withColumn("verdict", verdict)


def infer_source_name(path: Column) -> Column:
    """Infer the source name from a file path, returning '' if no source matches.

    The file name or its parent folder name must end in the source name, with dashes or underscores. The
    download names the ``last_updated`` file just ``...-updated.csv``.
    """
    normalized = regexp_replace(
        translate(path, "-", "_"), r"(?:last)?_updated\.csv\z", "last_updated.csv"
    )
    source_pattern = "|".join(REPORT_SOURCES)
    file_match = regexp_extract(normalized, rf"({source_pattern})\.csv\z", 1)
    return when(file_match != "", file_match).otherwise(
        regexp_extract(normalized, rf"({source_pattern})/[^/]*\z", 1)
    )


def _lookup_expected_columns() -> Column:
    return map_lookup(_EXPECTED_COLUMNS, "source_name", "array<string>")


def _filter_report_sources(df: DataFrame) -> DataFrame:
    return df.where(col("source_name").isin(list(REPORT_SOURCES)))


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN))


def _quote_unsafe_record(record: Column) -> Column:
    """Quote all fields in the rare records whose data the parser would misread as a line terminator or BOM."""

    def quote_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.startswith('"'), field).otherwise(quoted)

    needs_quoting = record.contains(_PARSER_LINE_END) | record.startswith(
        _BYTE_ORDER_MARK
    )
    return when(
        needs_quoting, array_join(transform(_fields(record), quote_field), ",")
    ).otherwise(record)


def _with_header(files_df: DataFrame, record: Column) -> DataFrame:
    """Parse each file's header, if any, stripping quotes and parentheses and converting names to snake case."""

    def normalize_name(name: Column) -> Column:
        unquoted = replace(regexp_replace(name, r'\A"|"\z', ""), lit('""'), lit('"'))
        return ascii_lower(translate(unquoted, " ()", "_"))

    indices = transform(
        _lookup_expected_columns(),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    headers_df = files_df.withColumn(
        "header", coalesce(transform(_fields(record), normalize_name), array())
    )
    return headers_df.withColumns({"header_fields": size("header"), "places": indices})
