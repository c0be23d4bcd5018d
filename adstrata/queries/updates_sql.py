"""DuckDB reference queries that produce the expected test results for `adstrata.queries.updates`."""

from adstrata.queries.features_sql import (
    ADVERTISER_FEATURES,
    IN_CALIFORNIA,
    LABELLED_SCALED_CTES,
    spend_rows_sql,
)
from adstrata.queries.segments_sql import SEGMENT_CENTROIDS
from adstrata.schema import MODEL_FEATURES

SEGMENT_LABEL_WRITEBACK = f"""
SELECT features.*, segment_b AS segment
FROM ({ADVERTISER_FEATURES}) AS features LEFT JOIN advertiser_labels USING (advertiser_id)"""

LATEST_AD_VERSIONS = """
SELECT * FROM creative_updates WHERE ad_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY reported_at DESC, update_id DESC) = 1"""

UPDATED_ADS = f"""
SELECT *, NULL::BIGINT AS update_id FROM creative_stats ANTI JOIN creative_updates USING (ad_id)
UNION ALL BY NAME
SELECT * EXCLUDE reported_at FROM ({LATEST_AD_VERSIONS})"""

AD_CHANGES = f"""
WITH updated AS (SELECT * EXCLUDE update_id FROM ({UPDATED_ADS})),
    gained AS (FROM updated EXCEPT ALL FROM creative_stats),
    lost AS (FROM creative_stats EXCEPT ALL FROM updated)
SELECT 1 AS table_version, 1 AS change, * FROM creative_stats
UNION ALL SELECT 2, 1, * FROM gained UNION ALL SELECT 2, -1, * FROM lost
UNION ALL SELECT 3, 1, * FROM lost UNION ALL SELECT 3, -1, * FROM gained"""

REFRESHED_FEATURES = f"""
SELECT *, coalesce(advertiser_id IN (
    SELECT advertiser_id FROM ({LATEST_AD_VERSIONS})
    UNION SELECT advertiser_id FROM creative_stats SEMI JOIN creative_updates USING (ad_id)), false) touched
FROM ({ADVERTISER_FEATURES.replace("creative_stats", f"({UPDATED_ADS})")})"""


def _assign_segments_sql(features_sql: str) -> str:
    columns = ", ".join(MODEL_FEATURES)
    return f"""(
    SELECT advertiser_id, arg_min(segment, (distance, segment)) AS segment
    FROM (
        SELECT advertiser_id, segment, sum((centre -
            (if(feature_no <= 3, ln(1 + abs(x)), x) - mean_value) / if(std_value = 0, 1, std_value)) ** 2)
            AS distance
        FROM (UNPIVOT ({features_sql}) ON {columns} INTO NAME feature VALUE x)
        JOIN scaler USING (feature)
        JOIN (UNPIVOT ({SEGMENT_CENTROIDS}) ON {columns} INTO NAME feature VALUE centre) USING (feature)
        GROUP BY ALL)
    GROUP BY ALL)"""


SEGMENT_MOVEMENTS = f"""
WITH {LABELLED_SCALED_CTES}
SELECT advertiser_id, earlier.segment AS segment_before, later.segment AS segment_after,
    CASE WHEN earlier.segment = later.segment THEN 'same' WHEN earlier.segment <> later.segment THEN 'moved'
         WHEN later.segment IS NULL THEN 'gone' ELSE 'new' END AS movement
FROM {_assign_segments_sql(ADVERTISER_FEATURES)} AS earlier
FULL JOIN {_assign_segments_sql(REFRESHED_FEATURES)} AS later USING (advertiser_id)"""

REGION_WEEKLY_SPEND = rf"""
SELECT CASE WHEN regexp_full_match(week_start_date, '\d\d\d\d-\d\d-\d\d')
            THEN date_trunc('week', try_cast(week_start_date AS DATE))::DATE END AS week_start,
    count(*) AS report_rows, sum(spend) AS spend_usd
FROM {spend_rows_sql("weekly_spend")}
WHERE advertiser_id IN (SELECT advertiser_id FROM creative_stats WHERE {IN_CALIFORNIA})
GROUP BY ALL"""
