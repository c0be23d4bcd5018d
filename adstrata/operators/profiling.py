"""Data profiling for loaded tables: sizes, nulls, distinct values, ranges and advertiser coverage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from adstrata.functions.text import WHITESPACE_PATTERN, extract_full_match, to_number
from adstrata.operators.ranking import percentiles, value_distribution
from adstrata.runtime import materialize, create_local_df
from adstrata.schema import ADVERTISER

ADVERTISER_TABLE = "advertiser_stats"
WEEK = "week_start_date"
COLUMN_KEY = ["table_name", "column_name"]

# 2^14 sketch buckets keep the standard error of distinct counts under 1%; median rank error is at most 0.1%.
SKETCH_BITS = 14
MEDIAN_ACCURACY = 1_000

Tables = Mapping[str, DataFrame]
Columns = Mapping[str, Sequence[str]]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into (``column_name``, ``text``) rows."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    return df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, text)")


def table_overview(tables: Tables) -> DataFrame:
    """Return one row per table with its size, null count, week range and coverage of `ADVERTISER_TABLE`."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        week_expr = WEEK if WEEK in df.columns else "string(NULL)"
        non_null_count_expr = " + ".join(f"count(`{column}`)" for column in df.columns)
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"count(*) * {len(df.columns)} - ({non_null_count_expr}) AS null_cells",
            f"min({week_expr}) AS earliest_week",
            f"max({week_expr}) AS latest_week",
        )

    summary_df = _union(summarize_table(name, df) for name, df in tables.items())
    advertiser_tables = {
        name: df for name, df in tables.items() if ADVERTISER in df.columns
    }
    coverage_columns = ["advertisers", "ids_not_in_stats", "stats_ids_absent"]
    summary_df = summary_df.withColumns(
        {name: lit(None).cast("bigint") for name in coverage_columns}
    )
    if advertiser_tables:
        summary_df = summary_df.unionByName(
            _advertiser_coverage(advertiser_tables), allowMissingColumns=True
        )
    metric_columns = [
        "row_count",
        "column_count",
        "null_cells",
        *coverage_columns,
        "earliest_week",
        "latest_week",
    ]
    return summary_df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def column_types(tables: Tables) -> DataFrame:
    """Return each column's stored type, value counts by inferred type, and narrowest type that fits all values."""
    text = col("text")
    value_type = (
        when(text.isNull(), "null")
        .when(
            extract_full_match(
                text, f"{WHITESPACE_PATTERN}([+-]?[0-9]++){WHITESPACE_PATTERN}"
            )
            .try_cast("bigint")
            .isNotNull(),
            "integer",
        )
        .when(to_number(text).isNotNull(), "other_number")
        .otherwise("text")
    )
    types_df = _union(
        _unpivot(df, df.columns).select(
            lit(name).alias("table_name"), "column_name", value_type.alias("kind")
        )
        for name, df in tables.items()
    )
    counts_df = types_df.groupBy(*COLUMN_KEY).agg(
        *(
            expr(f"count_if(kind = '{name}') AS {name}_count")
            for name in ("null", "integer", "other_number", "text")
        )
    )
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    schema_df = create_local_df(
        types_df.sparkSession,
        columns,
        "table_name string, column_name string, stored_type string",
    )
    narrowest = """CASE WHEN text_count > 0 THEN 'string' WHEN other_number_count > 0 THEN 'double'
                        WHEN integer_count > 0 THEN 'bigint' END"""
    return (
        schema_df.join(counts_df, COLUMN_KEY, "left")
        .fillna(0)
        .withColumn("narrowest_type", expr(narrowest))
    )


def _advertiser_presence(tables: Tables) -> DataFrame:
    """Return each advertiser id with one presence flag per table, using a single shuffle."""
    occurrences_df = _union(
        df.selectExpr(
            ADVERTISER, *(f"{other == name} AS `{other}`" for other in tables)
        )
        for name, df in tables.items()
    )
    flags = (bool_or(name).alias(name) for name in tables)
    return occurrences_df.where(isnotnull(ADVERTISER)).groupBy(ADVERTISER).agg(*flags)


def _advertiser_coverage(tables: Tables) -> DataFrame:
    in_stats_expr = ADVERTISER_TABLE if ADVERTISER_TABLE in tables else "false"
    structs = (
        f"""struct('{name}' AS table_name, count_if({name}) AS advertisers,
                   count_if({name} AND NOT {in_stats_expr}) AS ids_not_in_stats,
                   count_if({in_stats_expr} AND NOT {name}) AS stats_ids_absent)"""
        for name in tables
    )
    return _advertiser_presence(tables).selectExpr(
        f"inline(array({', '.join(structs)}))"
    )


def unmatched_advertisers(tables: Tables) -> DataFrame:
    """Return advertiser ids that appear in exactly one table, with that table's name as ``only_in``."""
    source_tables = array_compact(array(*(when(col(name), name) for name in tables)))
    presence_df = _advertiser_presence(tables).select(
        ADVERTISER, source_tables.alias("homes")
    )
    return presence_df.where("size(homes) = 1").selectExpr(
        ADVERTISER, "homes[0] AS only_in"
    )


def _text_counts(tables: Tables, columns: Columns) -> DataFrame:
    """Count ``rows`` per distinct string in each column. A zero-count null row keeps empty tables in the result."""
    column_keys = [
        (table, column) for table, names in columns.items() for column in names
    ]
    spark = next(iter(tables.values())).sparkSession
    placeholders_df = create_local_df(
        spark,
        [(*key, None, 0) for key in column_keys],
        "table_name string, column_name string, text string, rows bigint",
    )
    unpivoted_dfs = (
        _unpivot(tables[table], names).selectExpr(
            f"'{table}' AS table_name", "*", "1L AS rows"
        )
        for table, names in columns.items()
        if names
    )
    return (
        _union([placeholders_df, *unpivoted_dfs])
        .groupBy(*COLUMN_KEY, "text")
        .agg(F.sum("rows").alias("rows"))
    )


def _null_metrics() -> list[Column]:
    nulls_expr = "sum(if(text IS NULL, rows, 0))"
    return [
        expr(f"{nulls_expr} AS null_count"),
        expr(f"try_divide(100D * {nulls_expr}, sum(rows)) AS null_pct"),
    ]


def numeric_profile(tables: Tables, columns: Columns) -> DataFrame:
    """Return each column's null, unparseable and distinct number counts, range, mean and exact median.

    Rows are pre-aggregated by string value, so each distinct string is parsed and sorted only once.
    """
    counts_df = materialize(
        _text_counts(tables, columns).withColumn("value", to_number(col("text")) + 0.0)
    )
    metrics_df = counts_df.groupBy(*COLUMN_KEY).agg(
        *_null_metrics(),
        expr(
            "sum(if(text IS NOT NULL AND value IS NULL, rows, 0)) AS unreadable_count"
        ),
        expr("count(DISTINCT value) AS distinct_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr(
            "sum(value * rows) / sum(rows) FILTER (WHERE value IS NOT NULL) AS mean_value"
        ),
    )
    medians_df = percentiles(
        value_distribution(counts_df, COLUMN_KEY, "rows"), COLUMN_KEY, [50]
    )
    return metrics_df.join(
        medians_df.selectExpr(*COLUMN_KEY, "value AS median_value"), COLUMN_KEY, "left"
    )


def with_examples(
    df: DataFrame, by: Sequence[str], metrics: Sequence[Column], limit: int, name: str
) -> DataFrame:
    """Aggregate value counts (``text``, ``rows``), adding each group's most frequent values as column ``name``.

    Each task keeps only its local top ``limit`` values, so this is safe for high-cardinality columns.
    """
    sort_order = [isnull("text"), desc("rows"), "text"]
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
        top_values_df = df.withColumn("place", rank).where(col("place") <= limit)
    else:
        top_values_df = df.orderBy(*sort_order).limit(limit)
    metrics_df = df.groupBy(*by).agg(*metrics)
    passthrough_metrics = (
        F.max(column).alias(column) for column in metrics_df.columns[len(by) :]
    )
    combined_df = metrics_df.unionByName(
        top_values_df.select(*by, "text"), allowMissingColumns=True
    )
    return combined_df.groupBy(*by).agg(
        *passthrough_metrics, array_sort(collect_list("text")).alias(name)
    )


def text_profile(tables: Tables, columns: Columns, max_examples: int = 8) -> DataFrame:
    """Return each column's null metrics, exact distinct count and most frequent values."""
    metrics = [*_null_metrics(), count("text").alias("distinct_count")]
    return with_examples(
        _text_counts(tables, columns),
        COLUMN_KEY,
        metrics,
        max_examples,
        "sample_values",
    )


def estimated_profile(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count and median in one pass, with no sort."""
    parsed_columns = {
        f"{name}_number": to_number(col(name).cast("string"))
        for name in numeric_columns
    }

    def build_metrics(name: str) -> str:
        median = (
            f"percentile_approx({name}_number, 0.5, {MEDIAN_ACCURACY})"
            if name in numeric_columns
            else "NULL"
        )
        sketch = f"hll_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {SKETCH_BITS})"
        return f"""struct('{name}' AS column_name, count_if(`{name}` IS NULL) AS null_count,
                          hll_sketch_estimate({sketch}) AS distinct_estimate,
                          double({median}) AS median_estimate)"""

    return df.withColumns(parsed_columns).selectExpr(
        f"inline(array({', '.join(map(build_metrics, df.columns))}))"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    structs = (
        f"struct('{name}' AS column_name, count_if(`{name}` IS NULL) AS null_count)"
        for name in df.columns
    )
    return df.selectExpr(f"inline(array({', '.join(structs)}))").where("null_count > 0")


def value_counts(ads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ads per non-null value in each of the given columns."""
    non_null_df = _unpivot(ads_df, columns).where("text IS NOT NULL")
    return non_null_df.groupBy("column_name", col("text").alias("raw_value")).agg(
        count("*").alias("ads")
    )


def state_coverage(
    geo_df: DataFrame, country: str = "US", max_examples: int = 5
) -> DataFrame:
    """Return one country's row count, subdivision count and example subdivisions in the geographic spend table."""
    counts_df = (
        geo_df.where(col("country") == country)
        .groupBy(col("country_subdivision_primary").alias("text"))
        .agg(count("*").alias("rows"))
    )
    metrics = [
        expr("zeroifnull(sum(rows)) AS us_rows"),
        expr("count(text) AS us_states"),
    ]
    return with_examples(counts_df, [], metrics, max_examples, "sample_states")
