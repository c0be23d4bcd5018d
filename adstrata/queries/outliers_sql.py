"""DuckDB reference queries that tests use to verify `adstrata.queries.outliers`.

The queries compute all pairwise distances by brute force, so they are only suitable for small tables.
"""

from adstrata.queries.features_sql import (
    ALL_SCALED_CTES,
    FEATURES_BY_STATE,
    scaling_ctes,
)

_DENSITY_CTES = """
pairs AS MATERIALIZED (
    SELECT state_code, a.advertiser_id, b.advertiser_id AS neighbour_id,
        list_distance(a.vec, b.vec) AS distance
    FROM points AS a JOIN points AS b USING (state_code)),
k_distances AS MATERIALIZED (
    SELECT state_code, advertiser_id, distance AS k_distance FROM pairs
    QUALIFY row_number() OVER (PARTITION BY state_code, advertiser_id ORDER BY distance) = 5),
sags AS (
    SELECT state_code, k_distance,
        row_number() OVER (PARTITION BY state_code ORDER BY k_distance DESC) - 1 AS curve_position,
        max(k_distance) OVER state - k_distance - curve_position / (count(*) OVER state - 1)
            * (max(k_distance) OVER state - min(k_distance) OVER state) AS sag
    FROM k_distances WINDOW state AS (PARTITION BY state_code)),
curve AS (
    SELECT *, curve_position = min(if(deepest, curve_position, NULL)) OVER (PARTITION BY state_code) is_elbow
    FROM (SELECT *, sag >= max(sag) OVER (PARTITION BY state_code) - 1e-9 AS deepest FROM sags)),
radii AS MATERIALIZED (
    SELECT state_code, 0 AS attempt, NULL::INT AS percentile_level, k_distance AS eps
    FROM curve WHERE is_elbow
    UNION ALL
    SELECT state_code, unnest(range(1, 16)), unnest([5, 4, 3, 2, 1, 6, 7, 8, 10, 15, 95, 90, 85, 80, 75]),
        unnest(quantile_cont(
            k_distance, [.05, .04, .03, .02, .01, .06, .07, .08, .10, .15, .95, .90, .85, .80, .75]))
    FROM k_distances GROUP BY state_code),
judged AS MATERIALIZED (
    SELECT radii.*, pairs.advertiser_id, count(*) AS neighbours,
        NOT bool_or(k_distance <= eps + 1e-9) AS is_noise
    FROM radii JOIN pairs ON pairs.state_code = radii.state_code AND distance <= eps + 1e-9
    JOIN k_distances AS k ON k.state_code = pairs.state_code AND k.advertiser_id = neighbour_id
    GROUP BY ALL),
trials AS (
    SELECT state_code, attempt, percentile_level, eps, count(*) FILTER (neighbours >= 5) AS core_count,
        count(*) FILTER (is_noise) AS noise_count, count(*) FILTER (is_noise) / count(*) AS noise_share,
        noise_share BETWEEN 0.01 AND 0.20 AS acceptable
    FROM judged GROUP BY state_code, attempt, percentile_level, eps),
choice AS (
    SELECT *, CASE WHEN NOT acceptable THEN 'fallback' WHEN attempt = 0 THEN 'elbow' ELSE 'percentile' END
        AS chosen_by
    FROM (SELECT *, arg_min(noise_share, attempt) OVER (PARTITION BY state_code) < 0.01 AS quiet FROM trials)
    WHERE attempt = 1 OR acceptable AND (attempt < 10 OR quiet = (attempt = 10))
    QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY acceptable DESC, attempt) = 1),
at_eps AS MATERIALIZED (SELECT * FROM judged SEMI JOIN choice USING (state_code, attempt))"""

_RULE_CTES = """
thresholds AS (
    SELECT state_code, feature, 'p99.5' AS quantile_level, quantile_cont(raw, 0.995) AS threshold FROM cells
    WHERE feature IN ('total_spend', 'avg_cpi', 'ca_ad_count', 'avg_geo_targets') GROUP BY state_code, feature
    UNION ALL
    SELECT state_code, feature, 'p75', quantile_cont(raw, 0.75) FROM cells
    WHERE feature = 'total_spend' GROUP BY state_code, feature),
above AS (
    SELECT state_code, advertiser_id, list(feature || ' ' || quantile_level) AS marks
    FROM cells JOIN thresholds USING (state_code, feature) WHERE raw > threshold GROUP BY ALL),
hits AS (
    SELECT * FROM (
        SELECT state_code, advertiser_id, unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
            unnest(['total_spend p99.5' IN marks, 'avg_cpi p99.5' IN marks, pct_spend_in_peak_week > 0.95,
                    'ca_ad_count p99.5' IN marks, 'avg_geo_targets p99.5' IN marks,
                    avg_cpi = 0 AND 'total_spend p75' IN marks]) AS met,
            unnest(['Extreme total spend (top 0.5% of all advertisers)',
                    'Extreme cost-per-impression (top 0.5%)',
                    'Nearly 100% of spend in a single week',
                    'Extreme number of ' || state_code || ' ads (top 0.5%)',
                    'Extreme geographic targeting breadth (top 0.5%)',
                    'High spend with zero recorded impressions']) AS reason
        FROM features LEFT JOIN above USING (state_code, advertiser_id))
    WHERE met)"""

_FLAG_CTES = f"""{_DENSITY_CTES}, {_RULE_CTES},
flagged AS (
    SELECT features.*, is_noise::INT AS is_outlier, eps,
        CASE WHEN is_noise THEN coalesce(listed, 'Statistically isolated across multiple metrics')
             WHEN NOT is_noise THEN '' END AS outlier_reasons
    FROM features
    LEFT JOIN at_eps USING (state_code, advertiser_id)
    LEFT JOIN (SELECT state_code, advertiser_id, string_agg(reason, '; ' ORDER BY rule_no) AS listed
               FROM hits GROUP BY ALL) USING (state_code, advertiser_id))"""

NEAREST_NEIGHBOURS = f"""
WITH {ALL_SCALED_CTES}, {_DENSITY_CTES}
SELECT advertiser_id, (row_number() OVER (
        PARTITION BY advertiser_id ORDER BY neighbour_id <> advertiser_id, round(distance, 9), neighbour_id
    ))::INT AS neighbour_rank, neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""

K_DISTANCE_CURVE = f"WITH {ALL_SCALED_CTES}, {_DENSITY_CTES} SELECT curve_position, k_distance, is_elbow FROM curve"

EPS_NOISE_SCAN = f"""
WITH {ALL_SCALED_CTES}, {_DENSITY_CTES} SELECT * EXCLUDE (state_code, attempt) FROM trials WHERE attempt > 0"""

EPS_CHOICE = f"""
WITH {ALL_SCALED_CTES}, {_DENSITY_CTES} SELECT eps, chosen_by, percentile_level, noise_count, noise_share FROM choice"""

RADIUS_NEIGHBOUR_COUNTS = f"""
WITH {ALL_SCALED_CTES}, {_DENSITY_CTES} SELECT advertiser_id, neighbours, neighbours >= 5 AS is_core FROM at_eps"""

OUTLIER_THRESHOLDS = f"""
WITH {ALL_SCALED_CTES}, {_RULE_CTES}
SELECT feature, quantile_level, threshold, count(*) FILTER (raw > threshold) AS advertisers_above
FROM thresholds JOIN cells USING (feature) GROUP BY ALL"""

OUTLIER_RULE_HITS = f"WITH {ALL_SCALED_CTES}, {_RULE_CTES} SELECT advertiser_id, rule_no, reason FROM hits"

OUTLIER_FLAGS = f"""
WITH {ALL_SCALED_CTES}, {_FLAG_CTES} SELECT advertiser_id, is_outlier, outlier_reasons, eps FROM flagged"""

OUTLIERS_BY_STATE = f"""
WITH {scaling_ctes(FEATURES_BY_STATE)}, {_FLAG_CTES}
SELECT state_code, advertiser_id, is_outlier, outlier_reasons, eps FROM flagged"""

OUTLIER_REASON_COUNTS = f"""
WITH {ALL_SCALED_CTES}, {_FLAG_CTES}
SELECT reason, count(*) AS outliers
FROM (SELECT unnest(string_split(outlier_reasons, '; ')) AS reason FROM flagged WHERE is_outlier = 1)
GROUP BY ALL"""

OUTLIER_SPEND_LIST = f"""
WITH {ALL_SCALED_CTES}, {_FLAG_CTES}
SELECT row_number() OVER (ORDER BY total_spend DESC, advertiser_id) AS spend_rank,
    advertiser_id, advertiser_name, total_spend, avg_cpi, outlier_reasons
FROM flagged WHERE is_outlier = 1"""

ADVERTISER_NEIGHBOURHOODS = f"""
WITH {ALL_SCALED_CTES}, {_DENSITY_CTES}
SELECT own.advertiser_id, own.k_distance, min(greatest(distance, other.k_distance)) AS reach
FROM k_distances AS own JOIN pairs ON pairs.advertiser_id = own.advertiser_id
JOIN k_distances AS other ON other.advertiser_id = neighbour_id
GROUP BY ALL"""
