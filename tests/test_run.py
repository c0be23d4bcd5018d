"""End-to-end pipeline tests: results against brute-force references, output files, and stop/resume behaviour."""

import csv
import json
import math
import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import regexp_replace

from adstrata.operators import cells
from adstrata.operators.dashboard import DASHBOARD_COLUMNS
from adstrata.operators.features import FEATURE_COLUMNS
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.silhouette import Silhouettes
from adstrata.plans import phases
from adstrata.plans import settings as names
from adstrata.plans.figures import FIGURES, Figures
from adstrata.plans.run import PHASES, Run
from adstrata.plans.settings import FEATURE_TABLE, RunSettings
from adstrata.plans.summaries import build_summary_table
from adstrata.queries import clustering, inspection_sql, outliers_sql, updates_sql
from adstrata.queries.updates import score_with_run_model
from adstrata.schema import MODEL_FEATURES, Region, readable_name
from adstrata.sources import files
from adstrata.sources.store import TableStore
from tests import brute_force as brute
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_rows, write_edge_case_tables, write_rows


@pytest.fixture(scope="module")
def run(spark, small_tables, tmp_path_factory):
    return Run(spark, small_tables, str(tmp_path_factory.mktemp("run"))).start()


@pytest.fixture(scope="module")
def table(run):
    return run.dashboard().toPandas().sort_values("advertiser_id", ignore_index=True)


@pytest.fixture(scope="module")
def clean(table):
    return (table.is_outlier == 0).to_numpy()


@pytest.fixture(scope="module")
def matrix(table, clean):
    return brute.standardize_features(
        table[list(MODEL_FEATURES)].to_numpy(float), clean
    )


def read_csv(run, name):
    rows = []
    for part_path in sorted(Path(run.store.path(name)).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json(run, name):
    return json.loads(Path(run.store.path(name)).read_text(encoding="utf-8"))


def test_input_quality_is_reported(run, small_tables):
    ads_report = run.finished()["features"]["report"]["region_ads"]
    (expected,) = run_sql(small_tables, inspection_sql.REGION_PARSE_QUALITY).to_pylist()
    assert ads_report["impressions_unreadable"] == expected["impressions_unparsed"]
    assert all(
        ads_report[name] == expected[name] for name in expected if name.endswith("ads")
    )
    assert (
        len(set(ads_report["unreadable_examples"]))
        == len(expected["unparsed_examples"])
        == 5
    )
    null_counts = run_sql(small_tables, inspection_sql.REGION_NULL_COUNTS).to_pydict()
    assert {
        name: count for name, count in ads_report["nulls"].items() if count
    } == dict(zip(*null_counts.values()))


def test_cluster_assignments_satisfy_kmeans_and_ward_definitions(table, clean, matrix):
    kmeans = table.kmeans_cluster.to_numpy()
    ward = table.hier_cluster.to_numpy()
    k = kmeans.max() + 1
    brute.assert_kmeans_invariants(matrix[clean], kmeans[clean], k)
    assert (ward[clean] == brute.ward_labels(brute.greedy_ward(matrix[clean]), k)).all()
    assert brute.inertia(matrix[clean], kmeans[clean]) <= 1.1 * brute.inertia(
        matrix[clean], ward[clean]
    )
    for prefix, labels in {"kmeans": kmeans, "hier": ward}.items():
        centroids = brute.compute_centroids(matrix[clean], labels[clean])
        assert (
            labels[~clean] == brute.assign_nearest_centroid(matrix[~clean], centroids)
        ).all()
        assert (table[f"{prefix}_nearest_centroid"] == labels).all()


def test_selected_k_has_highest_score(run, table):
    candidates = run.finished()["kmeans"]["report"]["candidates"]
    silhouette, balance = (
        np.array([c[name] for c in candidates]) for name in ("silhouette", "balance")
    )
    reward = np.log(np.arange(4, 9) / 4) / (math.log(2) + 1e-9)
    scores = sum(
        weight * (x - x.min()) / (np.ptp(x) + 1e-9)
        for weight, x in [(0.5, silhouette), (0.3, balance)]
    )
    assert [c["score"] for c in candidates] == pytest.approx(scores + 0.2 * reward)
    assert [c["k"] for c in candidates if c["chosen"]] == [
        4 + np.argmax(scores + 0.2 * reward)
    ]
    assert [c["k"] for c in candidates if c["chosen"]] == [
        table.kmeans_cluster.nunique()
    ]


def test_display_columns(table, clean):
    inliers, outliers = table[clean], table[~clean]
    assert not table.drop(columns="advertiser_name").isna().any().any()
    assert (inliers.display_cluster == inliers.kmeans_cluster).all()
    assert (inliers.display_archetype == inliers.kmeans_archetype).all()
    assert (outliers.display_cluster == -1).all() and (
        outliers.methods_agree == 1
    ).all()
    assert (
        outliers.display_archetype
        == "Outlier: " + outliers.outlier_reasons.str.split(";").str[0]
    ).all()
    for prefix in ("kmeans", "hier"):
        archetypes = dict(
            zip(inliers[f"{prefix}_cluster"], inliers[f"{prefix}_archetype"])
        )
        outlier_prefixes = np.where(clean, "", "Outlier: ")
        assert (
            table[f"{prefix}_archetype"]
            == outlier_prefixes + table[f"{prefix}_cluster"].map(archetypes)
        ).all()


def test_summary_row(run, table, clean, matrix):
    summary = run.summary().first()
    assert (summary.advertisers, summary.outliers) == (len(table), (~clean).sum())
    assert summary.kmeans_k == summary.hier_k == table.hier_cluster.nunique()
    for prefix in ("kmeans", "hier"):
        scores = brute.silhouettes(
            matrix[clean], table[f"{prefix}_cluster"][clean].to_numpy()
        )
        assert summary[f"{prefix}_silhouette"] == pytest.approx(scores.mean())
    assert summary.pct_agreement == pytest.approx(table.methods_agree[clean].mean())
    assert read_json(run, names.VALIDATION_METRICS)["ari"] == summary.ari


@pytest.mark.parametrize(
    ("prefix", "name"), [("kmeans", names.KMEANS_SUMMARY), ("hier", names.WARD_SUMMARY)]
)
def test_summary_documents(spark, run, table, clean, prefix, name):
    document = read_json(run, name)
    assert document["_metadata"]["features_used"] == list(MODEL_FEATURES)
    for cluster in build_summary_table(spark, document).collect():
        members = table[table[f"{prefix}_cluster"] == cluster.cluster_id]
        inliers = members[members.is_outlier == 0]
        assert cluster.size_clean == len(inliers)
        assert cluster.size_with_outliers == (
            len(members) if prefix == "kmeans" else None
        )
        assert (cluster.n_clean, cluster.n_outliers) == (clean.sum(), (~clean).sum())
        assert {cluster.archetype_name} == set(inliers[f"{prefix}_archetype"])
        top_spenders = inliers.nlargest(5, "total_spend")
        assert cluster.top_spenders == list(
            zip(top_spenders.advertiser_name, top_spenders.total_spend)
        )
        assert all(
            metric.endswith("x average)") == (prefix == "hier")
            for metric in cluster.key_metrics
        )


def test_csv_exports_round_trip(run, table, clean):
    dashboard = read_csv(run, names.DASHBOARD_CSV)
    assert tuple(dashboard[0]) == DASHBOARD_COLUMNS
    exported_names = {row["advertiser_id"]: row["advertiser_name"] for row in dashboard}
    assert exported_names == dict(
        zip(table.advertiser_id, table.advertiser_name.fillna(""))
    )
    assert tuple(read_csv(run, names.FEATURES_CSV)[0]) == FEATURE_COLUMNS
    spends = [float(row["total_spend"]) for row in read_csv(run, names.OUTLIERS_CSV)]
    assert spends == sorted(table.total_spend[~clean], reverse=True)


@pytest.fixture(scope="module")
def stored_figures(run):
    return Figures(run).store_all()


@pytest.fixture(scope="module")
def figures(stored_figures):
    return {name: df.toPandas() for name, df in stored_figures.items()}


@pytest.mark.parametrize("method", ["kmeans", "hier"])
def test_cluster_plots_and_labels(figures, table, clean, matrix, method):
    inliers = table[clean]
    predicate = f"labelling == '{method}_cluster'"
    clusters = inliers.groupby(f"{method}_cluster")
    sizes = clusters.size()
    titles = clusters[f"{method}_archetype"].first()
    heatmap = figures["cluster_heatmap"].query(predicate)
    scatter = figures["cluster_scatter"].query(predicate)
    ratios = [
        clusters[name].mean()[n] / inliers[name].mean()
        for n, name in zip(heatmap.segment, heatmap.feature)
    ]
    assert len(ratios) == 10 * len(sizes) and heatmap.ratio.tolist() == pytest.approx(
        ratios
    )
    assert all(
        (plot.archetype == plot.segment.map(titles)).all()
        for plot in (heatmap, scatter)
    )
    assert (heatmap.readable == heatmap.feature.map(readable_name)).all()

    labels = figures["cluster_labels"].query(f"method == '{method}'")
    assert dict(zip(zip(labels.kind, labels.position), labels.label)) == {
        ("legend", -1): f"Outliers (n={(~clean).sum()})",
        **{
            ("legend", n): f"C{n}: {title} (n={sizes[n]})"
            for n, title in titles.items()
        },
        **{
            ("axis", n): f"PC{n} ({ratio:.1%})"
            for n, ratio in enumerate(brute.principal_axes(matrix[clean])[1], 1)
        },
        **{("heatmap_row", n): f"C{n}: {title}" for n, title in titles.items()},
        **{
            ("heatmap_column", rank): name
            for rank, name in zip(heatmap.importance_rank, heatmap.readable)
        },
    }
    assert labels.members.sum() == len(table)


def test_figures(figures, table, clean, matrix):
    assert tuple(figures) == FIGURES
    assert (
        len(figures["k_distance_curve"])
        == len(figures["outlier_scatter"])
        == len(table)
    )
    assert [
        len(figures[name])
        for name in ("k_selection", "dendrogram", "method_comparison")
    ] == [5, 39, 2]
    scatter = (
        figures["cluster_scatter"]
        .query("labelling == 'hier_cluster'")
        .sort_values("advertiser_id")
    )
    axes, variance_ratios = brute.principal_axes(matrix[clean])
    np.testing.assert_allclose(scatter[["pc1", "pc2"]], matrix @ axes.T, atol=1e-8)
    np.testing.assert_allclose(
        scatter[["pc1_share", "pc2_share"]].iloc[0], variance_ratios
    )


def test_k_distance_curve_and_outliers_at_eps_reuse_neighbour_search(
    run, table, small_tables, monkeypatch
):
    monkeypatch.delattr(cells, "search")
    curve_df = Figures(run).k_distance_curve().drop("eps")
    assert_same_rows(
        curve_df.toArrow(), run_sql(small_tables, outliers_sql.K_DISTANCE_CURVE)
    )
    scaled = brute.standardize_features(table[list(MODEL_FEATURES)].to_numpy(float))
    run_eps = run.summary().first().eps
    for eps in (0.7 * run_eps, run_eps):
        is_noise = np.array(brute.dbscan(scaled, eps)[1]) == "noise"
        assert {row.advertiser_id for row in run.outliers_at(eps).collect()} == set(
            table.advertiser_id[is_noise]
        )


def stored_columns(run, _, columns):
    """Return the dashboard with the "Outlier: " prefix stripped from the requested archetype columns.

    Only the final phase adds the prefix, so it is kept when `columns` includes `display_archetype`.
    """
    to_strip = (
        []
        if "display_archetype" in columns
        else [name for name in columns if name.endswith("_archetype")]
    )
    return run.dashboard().withColumns(
        {name: regexp_replace(name, "^Outlier: ", "") for name in to_strip}
    )


# Maps each query that reproduces part of the pipeline to a function returning the matching pipeline output.
PIPELINE_QUERIES = {
    clustering.resume_stopped_run: stored_columns,
    clustering.kmeans_segmentation: stored_columns,
    clustering.full_run_summary: lambda run, *_: run.summary(),
    clustering.kmeans_summary_document: lambda run, *_: build_summary_table(
        run.spark, read_json(run, names.KMEANS_SUMMARY)
    ),
    clustering.kmeans_k_selection: lambda _, figures, __: figures["k_selection"],
    clustering.full_run_scatter: lambda _, figures, __: figures["cluster_scatter"],
    clustering.full_run_heatmaps: lambda _, figures, __: figures["cluster_heatmap"],
    clustering.export_run_figures: lambda _, figures, __: figures["cluster_labels"],
}


def parametrize_with_small_tables(*queries):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, "small_tables") for query in queries]
    )


@parametrize_with_small_tables(*PIPELINE_QUERIES)
def test_queries_match_pipeline_output(run, stored_figures, query, query_result):
    expected_df = PIPELINE_QUERIES[query](
        run, stored_figures, query_result.column_names
    )
    assert_same_rows(
        query_result, expected_df.select(*query_result.column_names).toArrow()
    )


@parametrize_with_small_tables(
    clustering.ward_segmentation, clustering.ward_summary_document
)
def test_standalone_ward_defaults_to_five_clusters(clean, matrix, query, query_result):
    labels = brute.ward_labels(brute.greedy_ward(matrix[clean]), 5)
    actual = query_result.to_pandas()
    if query is clustering.ward_segmentation:
        assert (actual.sort_values("advertiser_id").hier_cluster[clean] == labels).all()
    else:
        assert actual.size_clean.tolist() == np.bincount(labels).tolist()
        assert set(actual.silhouette) == {
            round(brute.silhouettes(matrix[clean], labels).mean(), 4)
        }


@parametrize_with_small_tables(clustering.full_run_summary_approx)
def test_approximate_run_matches_exact_within_tolerance(run, query_result):
    assert query_result.to_pylist() == [
        pytest.approx(run.summary().first().asDict(), abs=0.02)
    ]


@parametrize_with_small_tables(score_with_run_model)
def test_saved_model_scores_refreshed_advertisers(
    small_tables, table, clean, matrix, query_result
):
    refreshed = run_sql(small_tables, updates_sql.REFRESHED_FEATURES).to_pandas()
    combined_features = np.vstack(
        [df[list(MODEL_FEATURES)].to_numpy(float) for df in (table, refreshed)]
    )
    scaled = brute.standardize_features(combined_features, np.flatnonzero(clean))[
        len(table) :
    ]
    centroids = brute.compute_centroids(
        matrix[clean], table.kmeans_cluster[clean].to_numpy()
    )
    labels = brute.assign_nearest_centroid(scaled, centroids)
    actual = query_result.to_pandas().set_index("advertiser_id")
    scored = actual.loc[refreshed.advertiser_id]
    assert set(actual.index) == {*table.advertiser_id, *refreshed.advertiser_id}
    assert (
        actual.run_cluster[table.advertiser_id].tolist()
        == table.kmeans_cluster.tolist()
    )
    assert scored.scored_cluster.tolist() == labels.tolist()
    assert scored.centre_distance.tolist() == pytest.approx(
        np.linalg.norm(scaled - centroids[labels], axis=1)
    )
    archetypes = table[clean].groupby("kmeans_cluster").kmeans_archetype.first()
    assert scored.scored_archetype.tolist() == archetypes[labels].tolist()
    assert (
        (actual.movement == "same") == (actual.run_cluster == actual.scored_cluster)
    ).all()


@pytest.mark.parametrize(("misled", "expected_passes"), [(False, 1), (True, 2)])
def test_exact_silhouette_runs_once_unless_k_is_misestimated(
    spark, run, tmp_path, monkeypatch, misled, expected_passes
):
    run_copy = Run(
        spark, run.tables.root, str(shutil.copytree(run.store.root, tmp_path / "copy"))
    )
    files.write_json(spark, run_copy.store.path("phases/kmeans.json"), {})
    exact_scores, calls = Silhouettes.exact_scores, []
    monkeypatch.setattr(
        Silhouettes,
        "exact_scores",
        lambda scorer: calls.append(scorer) or exact_scores(scorer),
    )
    if misled:
        wrong_k = max({7, 8} - {run.summary().first().kmeans_k})
        fake_means = {
            (DEFAULT_COHORT, f"k{k}"): float(k == wrong_k) for k in range(4, 9)
        }
        monkeypatch.setattr(Silhouettes, "estimated_means", lambda _: fake_means)
    assert_same_rows(run_copy.resume().summary().toArrow(), run.summary().toArrow())
    assert len(calls) == expected_passes


def test_resume_after_crash_matches_uninterrupted_run(
    spark, run, small_tables, tmp_path, monkeypatch
):
    stopped_run = Run(spark, small_tables, str(tmp_path)).start(stop_after="outliers")
    completed_phases = stopped_run.finished()
    assert stopped_run.summary().first().kmeans_k is None

    def crash_mid_commit(store, *_):
        Path(store.path(f"{FEATURE_TABLE}/v00000003.json")).write_text(
            '{"parts": ["deliberately cut sh'
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(phases, "kmeans_phase", crash_mid_commit)
        stopped_run.resume()
    resumed_run = Run(spark, small_tables, str(tmp_path)).resume()
    resumed_run.run_phase("validation")
    assert tuple(resumed_run.finished()) == PHASES
    assert all(
        resumed_run.finished()[name] == record
        for name, record in completed_phases.items()
    )
    assert_same_rows(resumed_run.dashboard().toArrow(), run.dashboard().toArrow())


def test_phase_rerun_or_settings_change_invalidates_downstream_phases(
    spark, run, small_tables, tmp_path
):
    run_dir = str(shutil.copytree(run.store.root, tmp_path / "copy"))
    assert (
        tuple(Run(spark, small_tables, run_dir, RunSettings(ward_k=3)).finished())
        == PHASES[:3]
    )
    assert (
        Run(
            spark, small_tables, run_dir, RunSettings(region=Region("TX", "Texas"))
        ).finished()
        == {}
    )
    run_copy = Run(spark, small_tables, run_dir)
    run_copy.run_phase("outliers")
    assert tuple(run_copy.finished()) == PHASES[:2]
    actual = run_copy.run_phase("validation")
    expected = run.finished()["validation"]["report"]
    assert all(
        actual[method] == pytest.approx(expected[method])
        for method in phases.METHOD_COLUMNS
    )
    assert_same_rows(run_copy.dashboard().toArrow(), run.dashboard().toArrow())


def test_ad_updates_refresh_features_and_invalidate_downstream_phases(spark, tmp_path):
    tables = write_edge_case_tables(tmp_path / "tables")
    pipeline = Run(spark, tables, str(tmp_path / "run"))
    updates_df = pipeline.tables.input("creative_updates")
    with pytest.raises(ValueError, match="holds no features"):
        pipeline.apply_updates(updates_df)
    old_flags_df = (
        pipeline.start(stop_after="outliers")
        .store.read(FEATURE_TABLE)
        .select("advertiser_id", "is_outlier")
    )
    pipeline.apply_updates(updates_df)
    assert tuple(pipeline.finished()) == PHASES[:1]
    stored_df = pipeline.store.read(FEATURE_TABLE)
    expected = run_sql(tables, updates_sql.REFRESHED_FEATURES)
    assert_same_rows(
        stored_df.select(*FEATURE_COLUMNS).toArrow(), expected.drop_columns("touched")
    )
    old_flags = dict(old_flags_df.collect())
    touched = dict(
        zip(expected["advertiser_id"].to_pylist(), expected["touched"].to_pylist())
    )
    expected_flags = {
        advertiser: None if touched[advertiser] else old_flags[advertiser]
        for advertiser in touched
    }
    assert dict(stored_df.select(*old_flags_df.columns).collect()) == expected_flags

    write_rows(
        Path(tables) / "weekly_spend.parquet",
        "weekly_spend",
        generate_edge_case_rows()["weekly_spend"] * 2,
    )
    assert pipeline.finished() == {}


def test_downstream_phases_handle_missing_columns(spark, run, tmp_path, caplog):
    store = TableStore(spark, tmp_path)
    store.replace(
        FEATURE_TABLE,
        run.dashboard().select("advertiser_id", "pct_video", "geo_hhi", "ca_ad_count"),
    )
    assert phases.run_ward_phase(store, RunSettings(ward_k=3))["quality"]["k"] == 3
    assert "no outlier flags" in caplog.text
    metrics = phases.validate(store)
    assert (metrics["kmeans"], metrics["hierarchical"]["k"], metrics["ari"]) == (
        {},
        3,
        None,
    )
    default_columns = (
        "is_outlier",
        "outlier_reasons",
        "methods_agree",
        "display_cluster",
    )
    assert phases.export_dashboard(store).select(
        *default_columns
    ).distinct().collect() == [(0, "", 1, None)]
    assert (
        phases.run_outlier_phase(store)["outliers"]
        == store.read(FEATURE_TABLE).where("is_outlier = 1").count()
        > 0
    )
    assert files.exists(spark, store.path(names.OUTLIERS_CSV))
