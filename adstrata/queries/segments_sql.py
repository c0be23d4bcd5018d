"""DuckDB reference queries that produce the expected test results for `adstrata.queries.segments`.

They evaluate the definitions by brute force over all pairs and matchings, so they only suit small tables.
"""

from adstrata.queries.features_sql import (
    ADVERTISER_FEATURES,
    LABELLED_SCALED_CTES,
    UNPACKED_FEATURE_COLUMNS,
)
from adstrata.schema import READABLE_NAMES

_UNPIVOTED_LABELS = "(UNPIVOT advertiser_labels ON segment_a, segment_b INTO NAME labelling VALUE segment)"
_MEAN_VECTOR = f"[{', '.join(f'avg(vec[{i}])' for i in range(1, 21))}]"

_SEGMENT_CTES = f"""{LABELLED_SCALED_CTES},
members AS MATERIALIZED (SELECT * FROM points JOIN {_UNPIVOTED_LABELS} USING (advertiser_id)),
centres AS (SELECT labelling, segment, count(*) AS members, {_MEAN_VECTOR} AS centre FROM members GROUP BY ALL)"""

SEGMENT_CENTROIDS = f"""
WITH {_SEGMENT_CTES}
SELECT segment, members, {UNPACKED_FEATURE_COLUMNS}
FROM (SELECT *, centre AS vec FROM centres WHERE labelling = 'segment_a')"""

NEAREST_CENTROID_ASSIGNMENT = f"""
WITH {_SEGMENT_CTES}
SELECT advertiser_id, segment, segment_a IS NULL AS assigned, list_distance(vec, centre) AS centre_distance
FROM points JOIN features USING (advertiser_id)
JOIN centres ON labelling = 'segment_a' AND segment = coalesce(segment_a, segment)
QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY centre_distance, segment) = 1"""

SEGMENT_FEATURE_PROFILE = f"""
WITH {LABELLED_SCALED_CTES}
SELECT *, if(overall_mean = 0, 1, segment_mean / overall_mean) AS ratio,
    CASE WHEN ratio > 1.15 THEN 'HIGH' WHEN ratio < 0.85 THEN 'LOW' ELSE 'AVERAGE' END AS direction
FROM (
    SELECT segment_a AS segment, feature, {list(READABLE_NAMES.values())}[feature_no] AS readable,
        avg(raw) AS segment_mean
    FROM cells JOIN advertiser_labels USING (advertiser_id) GROUP BY ALL)
JOIN (SELECT feature, avg(raw) AS overall_mean FROM cells WHERE fitted GROUP BY ALL) USING (feature)"""

SEGMENT_TOP_SPENDERS = f"""
SELECT segment_a AS segment,
    (row_number() OVER (PARTITION BY segment_a ORDER BY total_spend DESC, advertiser_id))::INT AS spend_rank,
    advertiser_id, advertiser_name, total_spend
FROM ({ADVERTISER_FEATURES}) JOIN advertiser_labels USING (advertiser_id) QUALIFY spend_rank <= 5"""

SEGMENT_SIZES = f"""
SELECT labelling, segment, members, 100 * members / n AS pct_of_total,
    avg(is_large::INT) OVER own * if(bool_and(is_large) OVER own, 1, 0.5) AS balance,
    min(members) OVER own < greatest(5, n // 100) AS degenerate
FROM (
    SELECT labelling, segment, count(*) AS members, sum(count(*)) OVER (PARTITION BY labelling) AS n,
        members >= greatest(5, floor(0.03 * n)) AS is_large
    FROM {_UNPIVOTED_LABELS} GROUP BY labelling, segment)
WINDOW own AS (PARTITION BY labelling)"""


def _silhouettes_sql(power: int) -> str:
    return f"""(
    SELECT labelling, advertiser_id, segment, min(distance) FILTER (other = segment) AS own_distance,
        min(distance) FILTER (other <> segment) AS other_distance,
        CASE WHEN other_distance IS NOT NULL THEN
            coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
        END AS silhouette
    FROM (
        SELECT labelling, a.advertiser_id, a.segment, b.segment AS other,
            avg(list_distance(a.vec, b.vec) ** {power}) FILTER (a.advertiser_id <> b.advertiser_id) distance
        FROM members AS a JOIN members AS b USING (labelling) GROUP BY ALL)
    GROUP BY labelling, advertiser_id, segment)"""


SILHOUETTE_BY_ADVERTISER = f"""
WITH {_SEGMENT_CTES} SELECT * EXCLUDE labelling FROM {_silhouettes_sql(1)} WHERE labelling = 'segment_a'"""

SQUARED_SILHOUETTE = f"""
WITH {_SEGMENT_CTES}
SELECT labelling, segment, count(*) AS members, avg(silhouette) AS silhouette
FROM {_silhouettes_sql(2)} GROUP BY ALL"""

_SEPARATION_CTES = f"""{_SEGMENT_CTES},
spreads AS (
    SELECT labelling, segment, centre, count(*) AS size, avg(list_distance(vec, centre)) AS spread,
        sum(list_distance(vec, centre) ** 2) AS scatter
    FROM members JOIN centres USING (labelling, segment) GROUP BY ALL),
separation AS (
    SELECT labelling, sum(size)::BIGINT AS n, count(*)::INT AS k, sum(scatter) AS within_ss,
        sum(size * list_distance(centre, (SELECT {_MEAN_VECTOR} FROM members)) ** 2) AS between_ss,
        CASE WHEN k BETWEEN 2 AND n - 1
            THEN if(within_ss = 0, 1, (between_ss / (k - 1)) / (within_ss / (n - k))) END calinski_harabasz,
        CASE WHEN k BETWEEN 2 AND n - 1 THEN avg(worst) END AS davies_bouldin,
        min(size) < greatest(5, n // 100) AS degenerate
    FROM (
        SELECT a.*, coalesce(max((a.spread + b.spread) / nullif(list_distance(a.centre, b.centre), 0)), 0)
            AS worst
        FROM spreads AS a JOIN spreads AS b USING (labelling) GROUP BY ALL)
    GROUP BY labelling)"""

SEGMENT_SEPARATION = (
    f"WITH {_SEPARATION_CTES} SELECT * EXCLUDE (n, degenerate) FROM separation"
)

SEGMENT_CONTINGENCY = """
SELECT segment_a, segment_b, count(advertiser_id) AS advertisers
FROM (SELECT * FROM (SELECT DISTINCT segment_a FROM advertiser_labels),
                    (SELECT DISTINCT segment_b FROM advertiser_labels))
LEFT JOIN advertiser_labels USING (segment_a, segment_b) GROUP BY ALL"""


def _adjusted_rand_index_sql(labels: str) -> str:
    def pair_count_sql(keys: str) -> str:
        group_sizes_sql = f"SELECT count(*) AS n FROM {labels} GROUP BY {keys}"
        return f"(SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM ({group_sizes_sql}))"

    return f"""(
    SELECT if(a = c AND b = c, 1, (c - a * b / t) / ((a + b) / 2 - a * b / t))
    FROM (SELECT {pair_count_sql("segment_a")} AS a, {pair_count_sql("segment_b")} AS b,
                 {pair_count_sql("segment_a, segment_b")} AS c, {pair_count_sql("()")} AS t))"""


ADJUSTED_RAND_AGREEMENT = f"""
SELECT *, CASE WHEN ari > 0.7 THEN 'STRONG' WHEN ari > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS verdict
FROM (SELECT count(*) AS advertisers, {_adjusted_rand_index_sql("advertiser_labels")} AS ari FROM advertiser_labels)"""


def _best_matching_ctes(labels: str) -> str:
    return f"""
    seconds AS (SELECT segment_b, rank() OVER (ORDER BY segment_b) AS place FROM {labels} GROUP BY segment_b),
    choices AS (
        SELECT place, segment_a, count(advertiser_id) AS gain
        FROM (SELECT * FROM seconds, (SELECT segment_a FROM {labels} UNION SELECT NULL))
        LEFT JOIN {labels} USING (segment_a, segment_b) GROUP BY ALL),
    matchings AS (
        SELECT []::INT[] AS partners, 0::BIGINT AS agreeing
        UNION ALL
        SELECT list_append(partners, segment_a), agreeing + gain
        FROM matchings JOIN choices ON place = len(partners) + 1
        WHERE segment_a IS NULL OR NOT list_contains(partners, segment_a)),
    best AS (
        SELECT * FROM matchings
        ORDER BY len(partners) DESC, list_count(partners) DESC, agreeing DESC, partners LIMIT 1)"""


SEGMENT_ALIGNMENT = f"""
WITH RECURSIVE {_best_matching_ctes("advertiser_labels")}
SELECT advertiser_id, segment_a, segment_b, partners[place] AS aligned_b,
    coalesce(partners[place] = segment_a, false)::INT AS methods_agree
FROM advertiser_labels JOIN seconds USING (segment_b), best"""

SEGMENTATION_VALIDITY = f"""
WITH RECURSIVE {_SEPARATION_CTES},
scored AS (SELECT * FROM advertiser_labels SEMI JOIN points USING (advertiser_id)), {_best_matching_ctes("scored")}
SELECT labelling, n, k, CASE WHEN k BETWEEN 2 AND n - 1 THEN mean END AS silhouette,
    calinski_harabasz, davies_bouldin, degenerate, {_adjusted_rand_index_sql("scored")} AS ari,
    (SELECT agreeing FROM best) / n AS pct_agreement
FROM separation
JOIN (SELECT labelling, avg(silhouette) AS mean FROM {_silhouettes_sql(1)} GROUP BY ALL) USING (labelling)"""
