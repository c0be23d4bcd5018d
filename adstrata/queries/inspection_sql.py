"""DuckDB reference queries that tests use to verify `adstrata.queries.inspection`."""

from adstrata.plans.inspection import NUMERIC_COLUMNS, TEXT_COLUMNS
from adstrata.queries.features_sql import (
    IN_CALIFORNIA,
    MIDPOINT,
    ad_metrics_sql,
    parse_number_sql,
    trim_sql,
)
from adstrata.schema import REPORT_SOURCES

_REGION_ADS = f"(SELECT * FROM creative_stats WHERE {IN_CALIFORNIA})"
_FEATURE_ADS = f"(SELECT * FROM {_REGION_ADS} WHERE advertiser_id IS NOT NULL)"


def _table_overview_sql(table: str, columns: list[str]) -> str:
    table_ids, stats_ids = (
        f"SELECT DISTINCT advertiser_id FROM {name} WHERE advertiser_id IS NOT NULL"
        for name in (table, "advertiser_stats")
    )
    advertiser_count, orphan_count, missing_count = (
        (
            f"(SELECT count(*) FROM ({query}))"
            if "advertiser_id" in columns
            else "NULL::BIGINT"
        )
        for query in (
            table_ids,
            f"{table_ids} EXCEPT {stats_ids}",
            f"{stats_ids} EXCEPT {table_ids}",
        )
    )
    week_sql = "week_start_date" if table == "weekly_spend" else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count,
        {" + ".join(f"count(*) FILTER ({column} IS NULL)" for column in columns)} AS null_cells,
        {advertiser_count} AS advertisers, {orphan_count} AS ids_not_in_stats, {missing_count} AS stats_ids_absent,
        min({week_sql}) AS earliest_week, max({week_sql}) AS latest_week
    FROM {table}"""


TABLE_OVERVIEW = " UNION ALL ".join(
    _table_overview_sql(name, schema.names) for name, schema in REPORT_SOURCES.items()
)


def _column_type_sql(table: str, column: str, stored_type: str) -> str:
    text_sql = f"{column}::VARCHAR"
    type_rank_sql = f"""CASE WHEN {column} IS NULL THEN 0
        WHEN regexp_full_match({trim_sql(text_sql)}, '[+-]?[0-9]+') AND try_cast({trim_sql(text_sql)} AS BIGINT) NOT NULL THEN 1
        WHEN {parse_number_sql(text_sql)} IS NOT NULL THEN 2 ELSE 3 END"""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{stored_type}' AS stored_type,
        count(*) FILTER (kind = 0) AS null_count, count(*) FILTER (kind = 1) AS integer_count,
        count(*) FILTER (kind = 2) AS other_number_count, count(*) FILTER (kind = 3) AS text_count,
        ['bigint', 'double', 'string'][max(kind)] AS narrowest_type
    FROM (SELECT {type_rank_sql} AS kind FROM {table})"""


COLUMN_TYPES = " UNION ALL ".join(
    _column_type_sql(name, field.name, field.dataType.simpleString())
    for name, schema in REPORT_SOURCES.items()
    for field in schema
)


def _null_stats_sql(table: str, column: str) -> str:
    null_count_sql = f"count(*) FILTER ({column} IS NULL)"
    return f"""'{table}' AS table_name, '{column}' AS column_name, {null_count_sql} AS null_count,
        100 * {null_count_sql} / nullif(count(*), 0) AS null_pct"""


def _most_frequent_values_sql(column: str, relation: str, limit: int) -> str:
    return f"""(SELECT coalesce(list({column} ORDER BY {column}), []) FROM (
        SELECT {column} FROM {relation} WHERE {column} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT {limit}))"""


NUMERIC_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT {_null_stats_sql(table, column)}, count({column}) - count(x) AS unreadable_count,
        count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, median(x) AS median_value
    FROM (SELECT {column}, {parse_number_sql(f"{column}::VARCHAR")} AS x FROM {table})"""
    for table, columns in NUMERIC_COLUMNS.items()
    for column in columns
)

TEXT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT {_null_stats_sql(table, column)}, count(DISTINCT {column}) AS distinct_count,
        {_most_frequent_values_sql(column, table, 8)} AS sample_values
    FROM {table}""" for table, columns in TEXT_COLUMNS.items() for column in columns)

US_STATE_COVERAGE = f"""
WITH us AS (SELECT * FROM advertiser_geo_spend WHERE country = 'US')
SELECT count(*) AS us_rows, count(DISTINCT country_subdivision_primary) AS us_states,
    {_most_frequent_values_sql("country_subdivision_primary", "us", 5)} AS sample_states
FROM us"""

UNMATCHED_ADVERTISER_IDS = """
SELECT advertiser_id, 'advertiser_stats' AS only_in
FROM advertiser_stats ANTI JOIN creative_stats USING (advertiser_id)
UNION
SELECT advertiser_id, 'creative_stats' FROM creative_stats ANTI JOIN advertiser_stats USING (advertiser_id)
WHERE advertiser_id IS NOT NULL"""

CREATIVE_VALUE_COUNTS = """
SELECT column_name, raw_value, count(*) AS ads
FROM (UNPIVOT creative_stats ON impressions, ad_type INTO NAME column_name VALUE raw_value) GROUP BY ALL"""

REGION_ADVERTISERS = (
    f"SELECT advertiser_id, count(*) AS region_ads FROM {_FEATURE_ADS} GROUP BY ALL"
)

REGION_TOP_SPENDERS = f"""
SELECT (row_number() OVER (ORDER BY total_spend_usd DESC NULLS LAST, advertiser_id))::INT AS spend_rank, *
FROM (
    SELECT advertiser_id, stats.advertiser_name, {parse_number_sql("spend_usd")} AS total_spend_usd,
        {parse_number_sql("total_creatives")} AS total_creatives, count(ad_id) AS ca_ads,
        sum(spend_range_min_usd::HUGEINT + spend_range_max_usd) / 2 AS est_ca_spend_usd
    FROM advertiser_stats AS stats JOIN {_REGION_ADS} USING (advertiser_id) GROUP BY ALL)
QUALIFY spend_rank <= 20"""

REGION_SPEND_BUCKETS = f"""
SELECT CASE WHEN x = 0 THEN '0' WHEN x < 1e4 THEN '1 - <10k' WHEN x < 1e5 THEN '10k - 100k'
            WHEN x < 1e6 THEN '100k - 1M' WHEN x < 1e7 THEN '1M - 10M' ELSE '> 10M' END AS spend_bucket,
    count(*) AS num_advertisers, min(x) AS min_spend_usd
FROM (SELECT {parse_number_sql("spend_usd")} AS x FROM advertiser_stats SEMI JOIN {_REGION_ADS} USING (advertiser_id))
GROUP BY ALL"""

REGION_AD_TYPE_MIX = f"SELECT ad_type, count(*) AS ads FROM {_REGION_ADS} GROUP BY ALL"

REGION_NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS null_count
    FROM {_FEATURE_ADS} WHERE {column} IS NULL HAVING count(*) > 0"""
    for column in REPORT_SOURCES["creative_stats"].names
)

REGION_PARSE_QUALITY = f"""
WITH measured AS ({ad_metrics_sql(f"SELECT *, 'CA' AS state_code, {MIDPOINT} AS midpoint FROM {_FEATURE_ADS}")})
SELECT count(*) AS ads, count(midpoint) AS impressions_parsed,
    count(*) FILTER (midpoint IS NULL) AS impressions_unparsed,
    {_most_frequent_values_sql("impressions", "(SELECT * FROM measured WHERE midpoint IS NULL)", 5)} AS unparsed_examples,
    count(*) FILTER (age_targeted = 1) AS age_targeted_ads,
    count(*) FILTER (gender_targeted = 1) AS gender_targeted_ads,
    count(*) FILTER (ca_districts > 0) AS district_targeted_ads,
    avg(age_targeted) AS age_rate, avg(gender_targeted) AS gender_rate,
    avg((ca_districts > 0)::INT) AS district_rate
FROM measured"""
