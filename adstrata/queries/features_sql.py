"""DuckDB reference queries that tests use to verify `adstrata.queries.features`.

The queries prioritize clarity over scalability and share no logic with the Spark code.
"""

from adstrata.schema import MODEL_FEATURES

IN_CALIFORNIA = (
    "contains(translate(geo_targeting_included, 'CALIFORN', 'californ'), 'california')"
)


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace from a string expression."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or yields null if it is invalid."""
    value = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    pattern = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"(CASE WHEN regexp_full_match({trim_sql(expr)}, {pattern}) AND isfinite({value}) THEN {value} END)"


def _split_list_sql(expr: str) -> str:
    return f"list_transform(string_split({expr}, ','), lambda item: {trim_sql('item')})"


_TRIMMED_IMPRESSIONS = trim_sql("impressions")
MIDPOINT = f"""(CASE
    WHEN starts_with({_TRIMMED_IMPRESSIONS}, '≥') OR starts_with({_TRIMMED_IMPRESSIONS}, '>=') THEN 1.5 * {parse_number_sql(f"ltrim({_TRIMMED_IMPRESSIONS}, '≥>=')")}
    WHEN len(string_split(impressions, '-')) = 2
        THEN ({parse_number_sql("split_part(impressions, '-', 1)")} + {parse_number_sql("split_part(impressions, '-', 2)")}) / 2
    WHEN NOT contains(impressions, '-') THEN {parse_number_sql("impressions")} END)"""

IMPRESSION_MIDPOINTS = f"""
SELECT impressions, count(*) AS ads, {MIDPOINT} AS midpoint FROM creative_stats GROUP BY impressions"""


def _age_share_sql(brackets: str) -> str:
    return f"coalesce(len(list_filter(ages, lambda a: a IN ({brackets}))) / nullif(len(ages), 0), 0)"


def ad_metrics_sql(ads_sql: str) -> str:
    """Build SQL that computes all ad-level metrics. ``ads_sql`` must return a ``state_code`` column."""
    return f"""
    SELECT *,
        if(impressions_midpoint > 0, spend_midpoint_usd / impressions_midpoint, 0) AS cost_per_impression,
        coalesce(age_targeting <> 'Not targeted', false)::INT AS age_targeted,
        {_age_share_sql("'18-24', '25-34'")} AS pct_target_young,
        {_age_share_sql("'35-44', '45-54'")} AS pct_target_middle,
        {_age_share_sql("'55-64', '≥65'")} AS pct_target_older,
        coalesce(gender_targeting <> 'Not targeted', false)::INT AS gender_targeted,
        coalesce('Female' IN genders AND 'Male' NOT IN genders, false)::INT AS female_only,
        coalesce('Male' IN genders AND 'Female' NOT IN genders, false)::INT AS male_only,
        if(geo_targeting_included <> '', len(places), 0)::INT AS geo_targets,
        coalesce(list_unique(list_transform(
            list_filter(places, lambda p: starts_with(p, state_code || '-')),
            lambda p: {trim_sql("split_part(p, '(', 1)")})), 0)::INT AS ca_districts
    FROM (
        SELECT *,
            coalesce(try_cast(trunc({parse_number_sql("num_of_days")}) AS BIGINT), 0) AS duration_days,
            (coalesce(spend_range_min_usd, 0)::DOUBLE + coalesce(spend_range_max_usd, 0)) / 2
                AS spend_midpoint_usd,
            coalesce({MIDPOINT}, 0) AS impressions_midpoint,
            list_filter({_split_list_sql("age_targeting")}, lambda a: a <> 'Unknown age') AS ages,
            {_split_list_sql("gender_targeting")} AS genders,
            {_split_list_sql("geo_targeting_included")} AS places
        FROM ({ads_sql}))"""


_ALL_ADS = ad_metrics_sql("SELECT *, 'CA' AS state_code FROM creative_stats")

CREATIVE_COST_METRICS = f"""
SELECT ad_id, advertiser_id, duration_days, spend_midpoint_usd, impressions_midpoint, cost_per_impression
FROM ({_ALL_ADS})"""

CREATIVE_AUDIENCE_TARGETING = f"""
SELECT ad_id, age_targeted, pct_target_young, pct_target_middle, pct_target_older,
    gender_targeted, female_only, male_only
FROM ({_ALL_ADS})"""

CREATIVE_GEO_TARGETING = f"SELECT ad_id, geo_targets, ca_districts FROM ({_ALL_ADS})"

ONLY_CALIFORNIA = "(SELECT 'CA' AS state_code, 'California' AS state_name)"


def _rollup_sql(states_sql: str) -> str:
    translate_args = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    ads_sql = f"""
        SELECT * FROM creative_stats JOIN {states_sql}
            ON contains(translate(geo_targeting_included, {translate_args}), translate(state_name, {translate_args}))
        WHERE advertiser_id IS NOT NULL"""
    return f"""
    SELECT state_code, advertiser_id, count(ad_id) AS ca_ad_count, avg(spend_midpoint_usd) AS avg_ad_spend,
        avg(impressions_midpoint) AS avg_impressions, avg(cost_per_impression) AS avg_cpi,
        avg(duration_days) AS avg_ad_duration,
        count(*) FILTER (ad_type = 'VIDEO') / count(*) AS pct_video,
        count(*) FILTER (ad_type = 'TEXT') / count(*) AS pct_text,
        count(*) FILTER (ad_type = 'IMAGE') / count(*) AS pct_image,
        avg(geo_targets) AS avg_geo_targets, avg(age_targeted) AS pct_age_targeted,
        avg(gender_targeted) AS pct_gender_targeted, avg(pct_target_young) AS avg_pct_target_young,
        avg(pct_target_middle) AS avg_pct_target_middle, avg(pct_target_older) AS avg_pct_target_older,
        avg(female_only) AS pct_female_only, avg(male_only) AS pct_male_only,
        avg(ca_districts) AS avg_ca_districts, avg((ca_districts > 0)::INT) AS has_district_targeting
    FROM ({ad_metrics_sql(ads_sql)}) GROUP BY state_code, advertiser_id"""


CREATIVE_ROLLUP = f"SELECT * EXCLUDE state_code FROM ({_rollup_sql(ONLY_CALIFORNIA)})"


def spend_rows_sql(table: str) -> str:
    """Build SQL that selects rows with a non-null advertiser ID and adds a numeric ``spend`` column."""
    spend_sql = f"coalesce({parse_number_sql('spend_usd')}, 0) AS spend"
    return f"(SELECT *, {spend_sql} FROM {table} WHERE advertiser_id IS NOT NULL)"


WEEKLY_CADENCE = f"""
SELECT advertiser_id, count(*) FILTER (spend > 0) AS weeks_active,
    coalesce(CASE WHEN avg(spend) > 0 THEN stddev_samp(spend) / avg(spend) END, 0) AS spend_consistency,
    max(spend) AS max_weekly_spend,
    CASE WHEN sum(spend) > 0 THEN max(spend) / sum(spend) ELSE 0 END AS pct_spend_in_peak_week
FROM {spend_rows_sql("weekly_spend")} GROUP BY advertiser_id"""


def _geo_concentration_sql(states_sql: str) -> str:
    return f"""
    SELECT state_code, advertiser_id, count(DISTINCT country_subdivision_primary) AS num_states,
        coalesce(sum(spend) FILTER (total > 0 AND country_subdivision_primary IN (state_code, state_name))
            / max(total), 0) AS pct_spend_ca,
        coalesce(sum((spend / nullif(total, 0)) ** 2), 0) AS geo_hhi
    FROM {states_sql}, (
        SELECT *, sum(spend) OVER (PARTITION BY advertiser_id) AS total
        FROM {spend_rows_sql("advertiser_geo_spend")})
    GROUP BY state_code, advertiser_id"""


GEO_CONCENTRATION = (
    f"SELECT * EXCLUDE state_code FROM ({_geo_concentration_sql(ONLY_CALIFORNIA)})"
)


def state_features_sql(states_sql: str) -> str:
    """Build SQL that computes the advertiser features for the given states."""
    zero_fill_columns = (
        "weeks_active spend_consistency max_weekly_spend pct_spend_in_peak_week"
        " num_states pct_spend_ca geo_hhi"
    ).split()
    return f"""
    SELECT state_code, advertiser_id, advertiser_name, coalesce({parse_number_sql("spend_usd")}, 0) AS total_spend,
        coalesce({parse_number_sql("total_creatives")}, 0) AS total_creatives,
        ads.* EXCLUDE (state_code, advertiser_id), {", ".join(f"coalesce({c}, 0) AS {c}" for c in zero_fill_columns)}
    FROM ({_rollup_sql(states_sql)}) AS ads
    JOIN advertiser_stats USING (advertiser_id)
    LEFT JOIN ({WEEKLY_CADENCE}) USING (advertiser_id)
    LEFT JOIN ({_geo_concentration_sql(states_sql)}) USING (state_code, advertiser_id)"""


FEATURES_BY_STATE = state_features_sql("state_codes")
ADVERTISER_FEATURES = (
    f"SELECT * EXCLUDE state_code FROM ({state_features_sql(ONLY_CALIFORNIA)})"
)


def scaling_ctes(features_sql: str, fitted: str = "true") -> str:
    """Build the ``features``, ``cells``, ``scaler`` and ``points`` CTEs that standardize features per state."""
    return f"""
    features AS MATERIALIZED ({features_sql}),
    cells AS (
        SELECT *, if(feature_no <= 3, ln(1 + abs(raw)), raw) AS value
        FROM (SELECT state_code, advertiser_id, {fitted} AS fitted, unnest({list(MODEL_FEATURES)}) AS feature,
                unnest(range(1, 21)) AS feature_no, unnest([{", ".join(MODEL_FEATURES)}]::DOUBLE[]) AS raw
              FROM features)),
    scaler AS (
        SELECT state_code, feature, feature_no, median(raw) AS median_value, avg(value) AS mean_value,
            if(stddev_pop(value) < 1e-12, 0, stddev_pop(value)) AS std_value
        FROM cells WHERE fitted GROUP BY ALL),
    points AS MATERIALIZED (
        SELECT state_code, advertiser_id,
            list((value - mean_value) / if(std_value = 0, 1, std_value) ORDER BY feature_no) AS vec
        FROM cells JOIN scaler USING (state_code, feature_no) GROUP BY ALL)"""


ALL_SCALED_CTES = scaling_ctes(state_features_sql(ONLY_CALIFORNIA))
LABELLED_SCALED_CTES = scaling_ctes(
    f"SELECT * FROM ({state_features_sql(ONLY_CALIFORNIA)}) LEFT JOIN advertiser_labels USING (advertiser_id)",
    fitted="segment_a IS NOT NULL",
)
UNPACKED_FEATURE_COLUMNS = ", ".join(
    f"vec[{index}] AS {name}" for index, name in enumerate(MODEL_FEATURES, 1)
)

SCALER_PARAMETERS = f"""
WITH {ALL_SCALED_CTES}
SELECT feature, feature_no::INT AS feature_no, feature_no <= 3 AS logged, median_value, mean_value, std_value
FROM scaler"""

SCALED_FEATURES = f"WITH {ALL_SCALED_CTES} SELECT advertiser_id, {UNPACKED_FEATURE_COLUMNS} FROM points"

LABELLED_SCALED_FEATURES = f"""
WITH {LABELLED_SCALED_CTES}
SELECT advertiser_id, segment_a IS NOT NULL AS labelled, {UNPACKED_FEATURE_COLUMNS}
FROM points JOIN features USING (advertiser_id)"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0) AS {name}"
    for name in (
        "spend_consistency",
        "pct_spend_in_peak_week",
        "pct_spend_ca",
        "geo_hhi",
    )
)
MEDIAN_IMPUTED_FEATURES = f"""
SELECT advertiser_id, {_IMPUTED_COLUMNS},
    2 * (weeks_active IS NULL)::INT + 2 * (num_states IS NULL)::INT AS imputed_count
FROM (SELECT advertiser_id FROM ({ADVERTISER_FEATURES}))
LEFT JOIN ({WEEKLY_CADENCE}) USING (advertiser_id)
LEFT JOIN ({GEO_CONCENTRATION}) USING (advertiser_id)"""
