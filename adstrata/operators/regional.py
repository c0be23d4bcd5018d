"""Reports on advertisers targeting a region. Each function takes ads already filtered to that region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, expr, lit

from adstrata.functions import ads as ad
from adstrata.functions.text import to_number
from adstrata.operators.creatives import GEO_TARGETING_COLUMN, filter_attributed
from adstrata.operators.profiling import with_examples
from adstrata.runtime import materialize
from adstrata.schema import ADVERTISER, CALIFORNIA, Region

_TARGETING_TYPES = ("age", "gender", "district")


def advertisers(region_ads: DataFrame) -> DataFrame:
    """Count each advertiser's ads in the region."""
    return (
        filter_attributed(region_ads)
        .groupBy(ADVERTISER)
        .agg(count("*").alias("region_ads"))
    )


def filter_advertisers_with_ads(df: DataFrame, region_ads: DataFrame) -> DataFrame:
    """Keep rows whose advertiser has an ad in the region, using a semi join on distinct advertiser IDs."""
    return df.join(region_ads.select(ADVERTISER).distinct(), ADVERTISER, "left_semi")


def top_spenders(stats: DataFrame, region_ads: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top advertisers by lifetime spend, with their ad count and estimated spend in the region."""
    region_totals = region_ads.groupBy(ADVERTISER).agg(
        expr("count(ad_id) AS ca_ads"),
        expr(
            "sum(double(spend_range_min_usd) + spend_range_max_usd) / 2 AS est_ca_spend_usd"
        ),
    )
    lifetime_totals = stats.select(
        ADVERTISER,
        "advertiser_name",
        to_number(col("spend_usd")).alias("total_spend_usd"),
        to_number(col("total_creatives")).alias("total_creatives"),
    )
    top = (
        lifetime_totals.join(region_totals, ADVERTISER)
        .orderBy(desc("total_spend_usd"), ADVERTISER)
        .limit(limit)
    )
    sort_sql = "array_sort(collect_list(struct(total_spend_usd IS NULL, 0 - total_spend_usd, struct(*) AS row)))"
    return top.selectExpr(f"posexplode({sort_sql})").selectExpr(
        "pos + 1 AS spend_rank", "col.row.*"
    )


def spend_buckets(stats: DataFrame, region_ads: DataFrame) -> DataFrame:
    """Return a histogram of advertisers' lifetime spend, in ascending order of spend."""
    return (
        filter_advertisers_with_ads(stats, region_ads)
        .select(to_number(col("spend_usd")).alias("spend"))
        .groupBy(ad.spend_bucket(col("spend")).alias("spend_bucket"))
        .agg(count("*").alias("num_advertisers"), F.min("spend").alias("min_spend_usd"))
        .orderBy(asc_nulls_last("min_spend_usd"))
    )


def ad_type_mix(region_ads: DataFrame) -> DataFrame:
    """Count ads by type, most frequent first. Null types form their own group."""
    return (
        region_ads.groupBy("ad_type")
        .agg(count("*").alias("ads"))
        .orderBy(desc("ads"), "ad_type")
    )


def parse_quality(
    region_ads: DataFrame, region: Region = CALIFORNIA, max_examples: int = 5
) -> DataFrame:
    """Return a single-row summary of impression parsing results and the frequency of each targeting type."""
    flags = filter_attributed(region_ads).select(
        "impressions",
        ad.impressions_midpoint(col("impressions")).isNotNull().alias("parsed"),
        ad.is_targeted(col("age_targeting")).alias("age"),
        ad.is_targeted(col("gender_targeting")).alias("gender"),
        (ad.count_districts(col(GEO_TARGETING_COLUMN), lit(region.code)) > 0).alias(
            "district"
        ),
    )
    counts = flags.groupBy(expr("if(parsed, NULL, impressions) AS text")).agg(
        count("*").alias("rows"),
        *(count_if(name).alias(name) for name in ("parsed", *_TARGETING_TYPES)),
    )
    totals = {
        "ads": "rows",
        "impressions_parsed": "parsed",
        **{f"{k}_targeted_ads": k for k in _TARGETING_TYPES},
    }
    agg_exprs = [
        expr(f"zeroifnull(sum({column})) AS {name}") for name, column in totals.items()
    ]
    return with_examples(
        materialize(counts), [], agg_exprs, max_examples, "unparsed_examples"
    ).selectExpr(
        "ads",
        "impressions_parsed",
        "ads - impressions_parsed AS impressions_unparsed",
        "unparsed_examples",
        *(f"{kind}_targeted_ads" for kind in _TARGETING_TYPES),
        *(
            f"try_divide({kind}_targeted_ads, ads) AS {kind}_rate"
            for kind in _TARGETING_TYPES
        ),
    )
