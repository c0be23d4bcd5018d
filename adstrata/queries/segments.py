"""Queries that profile, evaluate and compare the two input advertiser labellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr

from adstrata.functions.numeric import to_indicator
from adstrata.operators import (
    archetypes,
    forest,
    projection,
    regional,
    silhouette,
    validity,
)
from adstrata.operators.agreement import LabelOverlaps, PairCounts, contingency_table
from adstrata.operators.centroids import (
    centre_distance,
    centres_of,
    measure_segments,
    nearest_segment,
)
from adstrata.operators.features import advertiser_totals
from adstrata.plans import phases
from adstrata.plans.settings import FEATURE_TABLE
from adstrata.queries.inputs import (
    LABELLINGS,
    LabelledSpace,
    read_region_ads,
    build_labelled_features,
    create_scratch_store,
    table,
)
from adstrata.runtime import create_local_df
from adstrata.schema import ADVERTISER, MODEL_FEATURES

PRIMARY_LABELLING = LABELLINGS[0]


def segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's size and centroid in the scaled feature space."""
    space = LabelledSpace.read(spark, folder)
    scaled_df = space.labelled.selectExpr(
        f"{PRIMARY_LABELLING} AS segment", *space.scaler.unpack()
    )
    mean_exprs = (expr(f"avg({name}) AS {name}") for name in space.scaler.features)
    return scaled_df.groupBy("segment").agg(count("*").alias("members"), *mean_exprs)


def nearest_centroid_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each advertiser's segment, assigning unlabelled advertisers to the nearest centroid."""
    space = LabelledSpace.read(spark, folder)
    centroids = centres_of(
        measure_segments(space.rows, [PRIMARY_LABELLING], space.width)[
            PRIMARY_LABELLING
        ]
    )
    assigned_df = space.rows.withColumn(
        "segment", coalesce(PRIMARY_LABELLING, nearest_segment(centroids))
    )
    distance = centre_distance(centroids, "segment").alias("centre_distance")
    return assigned_df.select(
        ADVERTISER, "segment", expr("NOT labelled AS assigned"), distance
    )


def segment_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Project all advertisers onto the first two principal components, fitted on labelled advertisers."""
    space = LabelledSpace.read(spark, folder)
    pca_df = projection.project(
        space.rows, projection.principal_axes(space.labelled, space.scaler)
    )
    return pca_df.selectExpr(
        ADVERTISER,
        f"{PRIMARY_LABELLING} AS segment",
        "pc1",
        "pc2",
        "pc1_share",
        "pc2_share",
    )


def segment_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's mean with the mean over all labelled advertisers, for every model feature."""
    return archetypes.feature_profile(
        build_labelled_features(spark, folder), PRIMARY_LABELLING, MODEL_FEATURES
    )


def segment_top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five spenders per segment among advertisers that target the region."""
    totals_df = advertiser_totals(table(spark, folder, "advertiser_stats"))
    labelled_df = totals_df.join(table(spark, folder, "advertiser_labels"), ADVERTISER)
    return archetypes.top_spenders(
        regional.filter_advertisers_with_ads(
            labelled_df, read_region_ads(spark, folder)
        ),
        PRIMARY_LABELLING,
    )


def forest_global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by global random forest importance for each labelling."""
    space = LabelledSpace.read(spark, folder)
    rankings = forest.overall_importance(
        space.labelled, space.segments(*LABELLINGS), space.scaler.features
    )
    rows = [
        (name, *item, rank)
        for name, ranking in rankings.items()
        for rank, item in enumerate(ranking, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "labelling string, feature string, importance double, importance_rank int",
    )


def forest_segment_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five features per segment by one-vs-rest importance."""
    space = LabelledSpace.read(spark, folder)
    rankings = forest.segment_importance(
        space.labelled, space.segments(PRIMARY_LABELLING), space.scaler.features
    )
    rows = [
        (segment, rank, *item)
        for (_, segment), ranking in rankings.items()
        for rank, item in enumerate(ranking[: archetypes.TOP_FEATURES], 1)
    ]
    return create_local_df(
        spark,
        rows,
        "segment int, importance_rank int, feature string, importance double",
    )


def segment_archetype_names(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a readable name, a description and key metrics for each segment."""
    space = LabelledSpace.read(spark, folder)
    segment_archetypes = archetypes.name_segments(
        space.labelled,
        PRIMARY_LABELLING,
        space.segments(PRIMARY_LABELLING),
        space.scaler.features,
    )
    rows = [
        (segment, a.top_features, a.name, a.description, a.key_metrics)
        for segment, a in segment_archetypes.items()
    ]
    schema = (
        "segment int, top_features array<string>, archetype_name string, archetype_description string,"
        " key_metrics array<string>"
    )
    return create_local_df(spark, rows, schema)


def segment_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of each segment's mean to the overall mean for the ten most important features."""
    space = LabelledSpace.read(spark, folder)
    rankings = forest.overall_importance(
        space.labelled, space.segments(PRIMARY_LABELLING), space.scaler.features
    )
    return archetypes.heatmap(
        space.rows,
        PRIMARY_LABELLING,
        rankings.get(PRIMARY_LABELLING, []),
        space.scaler.features,
    )


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment sizes, with a balance score and a degeneracy flag for each labelling."""
    return validity.segment_sizes(table(spark, folder, "advertiser_labels"), LABELLINGS)


def silhouette_by_advertiser(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact silhouette score of each labelled advertiser."""
    space = LabelledSpace.read(spark, folder)
    scores_df = silhouette.Silhouettes.of(
        space.labelled, [PRIMARY_LABELLING], space.width
    ).exact_scores()
    return scores_df.selectExpr(
        f"id AS {ADVERTISER}", "segment", "own_distance", "other_distance", "silhouette"
    )


def squared_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's mean silhouette using squared distances, which avoids pairwise comparisons."""
    space = LabelledSpace.read(spark, folder)
    scores_df = silhouette.Silhouettes.of(
        space.labelled, LABELLINGS, space.width
    ).squared_scores()
    return scores_df.groupBy("labelling", "segment").agg(
        count("*").alias("members"), avg("silhouette").alias("silhouette")
    )


def silhouette_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each labelling's mean Euclidean silhouette in linear time."""
    space = LabelledSpace.read(spark, folder)
    labellings = space.segments(*LABELLINGS)
    estimates = validity.silhouettes(
        space.labelled, labellings, space.width, exact=False
    )
    rows = [
        (
            name,
            sum(segment.size for segment in segments.values()),
            len(segments),
            estimates[name],
        )
        for name, segments in labellings.items()
    ]
    return create_local_df(
        spark, rows, "labelling string, n bigint, k int, silhouette_estimate double"
    )


def silhouette_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute guaranteed lower and upper bounds on each labelling's mean Euclidean silhouette in linear time."""
    space = LabelledSpace.read(spark, folder)
    bounds_by_labelling = validity.silhouette_bounds(
        space.labelled, space.segments(*LABELLINGS), space.width
    )
    rows = [(name, *bounds) for name, bounds in bounds_by_labelling.items()]
    return create_local_df(
        spark,
        rows,
        "labelling string, silhouette_lower double, silhouette_upper double",
    )


def segment_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Calinski-Harabasz and Davies-Bouldin indices of each labelling."""
    space = LabelledSpace.read(spark, folder)
    rows = [
        (name, s.k, s.within_ss, s.between_ss, s.calinski_harabasz, s.davies_bouldin)
        for name, s in validity.score_separation(
            space.labelled, space.segments(*LABELLINGS)
        ).items()
    ]
    schema = (
        "labelling string, k int, within_ss double, between_ss double, calinski_harabasz double,"
        " davies_bouldin double"
    )
    return create_local_df(spark, rows, schema)


def segment_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contingency table of the two labellings, including zero counts."""
    return contingency_table(
        table(spark, folder, "advertiser_labels"), *LABELLINGS
    ).withColumnRenamed("count", "advertisers")


def adjusted_rand_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted Rand index of the two labellings and rate their agreement."""
    pair_counts = PairCounts.of(table(spark, folder, "advertiser_labels"), *LABELLINGS)
    row = (pair_counts.rows, pair_counts.adjusted_rand(), pair_counts.verdict())
    return create_local_df(
        spark, [row], "advertisers bigint, ari double, verdict string"
    )


def segment_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Map each advertiser's ``segment_b`` to the matching ``segment_a`` ID and flag whether the labels agree."""
    labels_df = table(spark, folder, "advertiser_labels")
    aligned = LabelOverlaps.count(labels_df, *LABELLINGS).aligned("segment_b")
    return labels_df.withColumns(
        {
            "aligned_b": aligned,
            "methods_agree": to_indicator(aligned == col("segment_a")),
        }
    )


def validate_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job and return quality and agreement metrics for the two labellings."""
    run_store = create_scratch_store(spark, "run")
    run_store.replace(FEATURE_TABLE, build_labelled_features(spark, folder))
    metrics = phases.validate(run_store, methods={name: name for name in LABELLINGS})
    metric_keys = (
        "n",
        "k",
        "silhouette",
        "calinski_harabasz",
        "davies_bouldin",
        "degenerate",
    )
    rows = [
        (
            name,
            *(metrics[name][key] for key in metric_keys),
            metrics["ari"],
            metrics["pct_agreement"],
        )
        for name in LABELLINGS
        if metrics[name]
    ]
    schema = (
        "labelling string, n bigint, k int, silhouette double, calinski_harabasz double,"
        " davies_bouldin double, degenerate boolean, ari double, pct_agreement double"
    )
    return create_local_df(spark, rows, schema)
