"""Density-based outlier detection for advertisers, with human-readable reasons."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    nullif,
    replace,
    split,
    struct,
    when,
)

from adstrata.functions.text import strip
from adstrata.functions.vectors import map_lookup
from adstrata.operators.density import DensityModel, DensitySettings, RadiusChoice
from adstrata.operators.points import Points, cohort_column
from adstrata.operators.ranking import with_positions
from adstrata.operators.scaling import Scaler, feature_percentiles
from adstrata.runtime import run_in_parallel
from adstrata.schema import ADVERTISER, CALIFORNIA, STATE, Region


class Percentile(NamedTuple):
    """A threshold defined as a percentile of the checked feature over all rows in the cohort."""

    percent: float


class Check(NamedTuple):
    """A comparison of one unscaled feature with a constant or a `Percentile`; greater-than by default."""

    feature: str
    bound: float | Percentile
    compare: Callable[[Column, Column], Column] = operator.gt


class Rule(NamedTuple):
    """An outlier reason that applies when all its checks match. ``{state}`` is replaced with the region code."""

    reason: str
    checks: Sequence[Check]


# Outlier reasons shown on the dashboard, in display order.
DEFAULT_RULES = (
    Rule(
        "Extreme total spend (top 0.5% of all advertisers)",
        [Check("total_spend", Percentile(99.5))],
    ),
    Rule(
        "Extreme cost-per-impression (top 0.5%)", [Check("avg_cpi", Percentile(99.5))]
    ),
    Rule(
        "Nearly 100% of spend in a single week", [Check("pct_spend_in_peak_week", 0.95)]
    ),
    Rule(
        "Extreme number of {state} ads (top 0.5%)",
        [Check("ca_ad_count", Percentile(99.5))],
    ),
    Rule(
        "Extreme geographic targeting breadth (top 0.5%)",
        [Check("avg_geo_targets", Percentile(99.5))],
    ),
    Rule(
        "High spend with zero recorded impressions",
        [Check("avg_cpi", 0, operator.eq), Check("total_spend", Percentile(75))],
    ),
)
FALLBACK_REASON = "Statistically isolated across multiple metrics"

# Limits the quantile sketch's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def required_cut_offs(rules: Sequence[Rule]) -> list[tuple[str, float]]:
    """Return the distinct (feature, percent) pairs that the rules use as percentile thresholds."""
    checks = (
        check
        for rule in rules
        for check in rule.checks
        if isinstance(check.bound, Percentile)
    )
    return list(dict.fromkeys((check.feature, check.bound.percent) for check in checks))


def exact_cut_offs(
    features_df: DataFrame, rules: Sequence[Rule]
) -> dict[str, dict[tuple[str, float], float]]:
    """Compute the rules' exact percentile thresholds for each cohort."""
    required_keys = required_cut_offs(rules)
    if not required_keys:
        return {}
    feature_names, percents = (
        list(dict.fromkeys(values)) for values in zip(*required_keys)
    )
    return {
        cohort: {key: thresholds[key] for key in required_keys if key in thresholds}
        for cohort, thresholds in feature_percentiles(
            features_df, feature_names, percents
        ).items()
    }


def _threshold_row(feature: str, percent: float, *metrics: Column) -> Column:
    return struct(
        lit(feature).alias("feature"),
        lit(f"p{percent:g}").alias("quantile_level"),
        *metrics,
    )


def threshold_report(
    features_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return one region's exact thresholds and the number of advertisers above each."""
    thresholds = next(iter(exact_cut_offs(features_df, rules).values()), {})
    rows = []
    for feature, percent in required_cut_offs(rules):
        threshold = lit(thresholds.get((feature, percent))).cast("double")
        count_above = count_if(col(feature) > threshold).alias("advertisers_above")
        rows.append(
            _threshold_row(feature, percent, threshold.alias("threshold"), count_above)
        )
    return (
        features_df.agg(array(*rows).alias("rows"))
        .select(inline("rows"))
        .where("threshold IS NOT NULL")
    )


def estimated_threshold_report(
    features_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Estimate one region's thresholds with mergeable sketches, in a single pass without sorting."""
    rows = [
        _threshold_row(
            feature,
            percent,
            expr(
                f"percentile_approx(double(`{feature}`), {percent / 100}, {SKETCH_ACCURACY}) AS threshold"
            ),
            count("*").alias("advertisers"),
        )
        for feature, percent in required_cut_offs(rules)
    ]
    return (
        features_df.agg(array(*rows).alias("rows"))
        .select(inline("rows"))
        .where("advertisers > 0")
    )


def rule_hits(
    features_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    region: Region = CALIFORNIA,
) -> Column:
    """Fit the rules to a feature table and return an array column of matches (``rule_no``, ``reason``).

    Rules that reference a missing feature are skipped without renumbering the others.
    """
    applicable_rules = {
        rule_no: rule
        for rule_no, rule in enumerate(rules, 1)
        if all(check.feature in features_df.columns for check in rule.checks)
    }
    thresholds = exact_cut_offs(features_df, list(applicable_rules.values()))
    state = col(STATE) if STATE in features_df.columns else lit(region.code)

    def build_condition(check: Check) -> Column:
        if not isinstance(check.bound, Percentile):
            return check.compare(col(check.feature), lit(check.bound))
        bounds = {
            cohort: values.get((check.feature, *check.bound))
            for cohort, values in thresholds.items()
        }
        return check.compare(
            col(check.feature), map_lookup(bounds, cohort_column(features_df), "double")
        )

    def build_rule_hit(rule_no: int, rule: Rule) -> Column:
        reason = replace(lit(rule.reason), lit("{state}"), state)
        is_match = reduce(operator.and_, map(build_condition, rule.checks))
        return when(is_match, struct(lit(rule_no), reason))

    hits = array(
        *(build_rule_hit(rule_no, rule) for rule_no, rule in applicable_rules.items())
    )
    return array_compact(hits.cast("array<struct<rule_no:int,reason:string>>"))


class Outliers(NamedTuple):
    """A feature table with ``is_outlier``, ``outlier_reasons`` and ``eps``, plus the chosen radii and model."""

    flagged: DataFrame
    choices: dict[str, RadiusChoice]
    density: DensityModel


def flag_outliers(
    features_df: DataFrame,
    settings: DensitySettings = DensitySettings(),
    rules: Sequence[Rule] = DEFAULT_RULES,
    region: Region = CALIFORNIA,
) -> Outliers:
    """Flag and explain density outliers in a materialized feature table, independently for each cohort.

    The three added columns are null for cohorts that are too small to score.
    """
    features_df = features_df.drop("is_outlier", "outlier_reasons", "eps")

    def fit_density_model() -> tuple[DensityModel, dict[str, RadiusChoice]]:
        model = DensityModel(
            Points.of(Scaler.fit(features_df).vectorize(features_df)), settings
        )
        return model, model.choices()

    (model, radius_choices), hits = run_in_parallel(
        features_df.sparkSession,
        fit_density_model,
        lambda: rule_hits(features_df, rules, region),
    )
    reason_text = coalesce(
        nullif(array_join(hits["reason"], "; "), lit("")), lit(FALLBACK_REASON)
    )
    reasons = (
        when(col("is_outlier") == 1, reason_text).otherwise("").alias("outlier_reasons")
    )
    scored_df = model.flags(
        {cohort: choice.trial.eps for cohort, choice in radius_choices.items()}
    )
    unscored_df = features_df.where(
        ~cohort_column(features_df).isin(list(radius_choices))
    )
    flagged_df = scored_df.select(*features_df.columns, "is_outlier", reasons, "eps")
    return Outliers(
        flagged_df.unionByName(unscored_df, allowMissingColumns=True),
        radius_choices,
        model,
    )


def reason_counts(flagged_df: DataFrame) -> DataFrame:
    """Count outliers per reason, most frequent first."""
    return (
        flagged_df.where("is_outlier = 1")
        .select(explode(split("outlier_reasons", ";")).alias("item"))
        .groupBy(strip(col("item")).alias("reason"))
        .agg(count("*").alias("outliers"))
        .where("reason != ''")
        .orderBy(desc("outliers"), "reason")
    )


SPEND_LIST_COLUMNS = ("advertiser_name", "total_spend", "avg_cpi", "outlier_reasons")


def by_descending_spend() -> list[Column]:
    """Return the sort order for all spend rankings: total spend descending, then advertiser id."""
    return [desc("total_spend"), asc(ADVERTISER)]


def spend_list(flagged_df: DataFrame) -> DataFrame:
    """Return all outliers with their ``spend_rank``."""
    outliers_df = flagged_df.where("is_outlier = 1").select(
        ADVERTISER, *SPEND_LIST_COLUMNS
    )
    ranked_df = with_positions(outliers_df, by_descending_spend())
    return ranked_df.selectExpr("position + 1 AS spend_rank", *outliers_df.columns)
