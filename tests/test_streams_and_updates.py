"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, isnull

from adstrata.plans import phases, refresh
from adstrata.plans.load import load_export
from adstrata.queries import features_sql, updates_sql
from adstrata.queries.updates import stream_export_ingest
from adstrata.runtime import create_local_df
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.store import TableStore
from adstrata.streaming import ingest, measures, upserts
from adstrata.streaming.feeds import read_feed, start
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_rows, write_edge_case_tables, write_rows
from tests.test_loading import awkward_file, parse_with_python


def stream_rows_with_restart(
    spark, base_dir: Path, source: str, rows: list[dict], start_job
) -> TableStore:
    """Stream shuffled rows as three files, restarting after the second so that its micro-batch is replayed."""
    rows = random.Random(0).sample(rows, len(rows))
    landing_store = TableStore(spark, base_dir / "inbox")
    store = TableStore(spark, base_dir / "store")
    for parts in ([0, 1], [2]):
        for part in parts:
            write_rows(
                Path(landing_store.path(f"{source}.parquet")) / f"{part}.parquet",
                source,
                rows[part::3],
            )
        start_job(
            read_feed(landing_store, source, files_per_batch=1), store
        ).awaitTermination()
        for commit_file in base_dir.glob("store/progress/*/commits/*1*"):
            commit_file.unlink()
    return store


@pytest.mark.parametrize(
    ("source", "job", "table", "sql"),
    [
        (
            "creative_stats",
            measures.track_creative_rollup,
            measures.CREATIVE_ROLLUP,
            features_sql.CREATIVE_ROLLUP,
        ),
        (
            "weekly_spend",
            measures.track_weekly_cadence,
            measures.WEEKLY_CADENCE,
            features_sql.WEEKLY_CADENCE,
        ),
        (
            "creative_updates",
            upserts.track_latest_ads,
            upserts.LATEST_ADS,
            updates_sql.LATEST_AD_VERSIONS,
        ),
    ],
    ids=["rollup", "cadence", "upserts"],
)
def test_stream_equals_batch(spark, tmp_path, odd_tables, source, job, table, sql):
    store = stream_rows_with_restart(
        spark, tmp_path, source, generate_edge_case_rows()[source], job
    )
    assert_same_rows(store.read(table).toArrow(), run_sql(odd_tables, sql))


def test_late_arriving_data_updates_weekly_spend(spark, tmp_path, odd_tables):
    ads_df = TableStore(spark, odd_tables).input("creative_stats")

    def start_job(feed, store):
        return measures.track_region_weekly_spend(feed, ads_df, store)

    store = stream_rows_with_restart(
        spark,
        tmp_path,
        "weekly_spend",
        generate_edge_case_rows()["weekly_spend"],
        start_job,
    )
    expected = run_sql(odd_tables, updates_sql.REGION_WEEKLY_SPEND)
    assert_same_rows(store.read(measures.REGION_WEEKLY_SPEND).toArrow(), expected)


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    csv_texts = [*map(awkward_file, range(5)), "", "Advertiser_ID\n"]
    export_files = [
        {"file_id": n, "source_name": "weekly_spend", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    export_files += [
        {"file_id": 7, "source_name": "keywords", "csv_text": "a\n1\n1,2\n"}
    ]
    export_files += [
        {"file_id": 8, "source_name": "geo_spend", "csv_text": "Country\nUS\n"}
    ]
    store = stream_rows_with_restart(
        spark, tmp_path, "export_files", export_files, ingest.ingest_export
    )
    parsed = [parse_with_python(text, "weekly_spend") for text in csv_texts]
    expected = [
        (n, "weekly_spend", "loaded", len(rows), rejected)
        for n, (rows, rejected) in enumerate(parsed)
    ]
    expected += [(7, "keywords", "ignored", 0, 0), (8, "geo_spend", "loaded", 1, 0)]
    assert sorted(ingest.build_ingest_report(store).collect()) == expected
    assert store.input("geo_spend").select("country", "spend_usd").collect() == [
        ("US", None)
    ]
    landing_store = TableStore(spark, tmp_path / "inbox")
    landing_store.replace("export_files", landing_store.read("export_files"))
    ingest.ingest_export(
        read_feed(landing_store, "export_files"), store
    ).awaitTermination()
    assert sorted(ingest.build_ingest_report(store).collect()) == expected


def test_streaming_export_ingest_matches_python_parser(spark, small_tables):
    expected = []
    for file in pq.read_table(f"{small_tables}/export_files.parquet").to_pylist():
        source = file["source_name"]
        is_known = file["source_name"] in REPORT_SOURCES
        rows, rejected = (
            parse_with_python(file["csv_text"], source) if is_known else ([], 0)
        )
        expected.append(
            (
                file["file_id"],
                source,
                "loaded" if is_known else "ignored",
                len(rows),
                rejected,
            )
        )
    assert sorted(stream_export_ingest(spark, small_tables).collect()) == sorted(
        expected
    )


def test_batch_loads_streams_and_upserts_write_to_same_table(spark, tmp_path):
    landing_store = TableStore(spark, tmp_path / "inbox")
    store = TableStore(spark, tmp_path / "my tables")
    (tmp_path / "download").mkdir()
    (tmp_path / "download" / "ads-creative-stats.csv").write_text(
        "Ad_ID,Ad_Type\nloaded,TEXT\nalso loaded,TEXT\n"
    )
    (tmp_path / "download" / "ads-geo-spend.csv").write_text("Country\nUS\n")

    def ingest_file(file_id: int, csv_text: str) -> None:
        row = {
            "file_id": file_id,
            "source_name": "creative_stats",
            "csv_text": csv_text,
        }
        write_rows(
            Path(landing_store.path(f"export_files.parquet/{file_id}.parquet")),
            "export_files",
            [row],
        )
        ingest.ingest_export(
            read_feed(landing_store, "export_files"), store
        ).awaitTermination()

    load_export(spark, str(tmp_path / "download"), store.root)
    feed = read_feed(store, "creative_stats")
    batch_sizes = []
    ingest_file(1, "Ad_ID,Regions\nstreamed,US\nalso streamed,US\n")
    start(
        feed.rows,
        store,
        "count",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        None,
    ).awaitTermination()
    assert batch_sizes == [4]
    changes = [("loaded", "VIDEO", 1, 1), ("new", "IMAGE", 2, 1)]
    updates_df = create_local_df(
        spark, changes, "ad_id string, ad_type string, update_id int, reported_at int"
    )
    refresh.apply_ad_updates(store, updates_df)
    ingest_file(2, "Ad_ID\nlate\n")
    assert sorted(
        store.input("creative_stats").select("ad_id", "ad_type", "regions").collect()
    ) == [
        ("also loaded", "TEXT", None),
        ("also streamed", None, "US"),
        ("late", None, None),
        ("loaded", "VIDEO", None),
        ("new", "IMAGE", None),
        ("streamed", None, "US"),
    ]
    assert sorted(
        ingest.build_ingest_report(store).select("file_id", "stored_rows").collect()
    ) == [(1, 2), (2, 1)]


def test_small_updates_reuse_existing_files_and_superseded_files_are_pruned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("adstrata.sources.store.MAX_RETRACTION_LISTS", 3)
    store = TableStore(spark, tmp_path)
    base_files = set(
        store.replace(
            "numbers", spark.range(0, 100, 1, 10).selectExpr("id", "0 AS hits")
        ).inputFiles()
    )
    increment = "hits + 1 AS hits"
    for _ in range(4):
        updated_df = store.update(
            "numbers",
            lambda df: df.where("id = 42"),
            lambda df: df.selectExpr("id", increment),
        )
        store.discard_superseded("numbers", keep=1)
    assert base_files <= set(updated_df.inputFiles())
    assert store.read("numbers").selectExpr("count(*)", "sum(hits)").first() == (100, 4)
    assert sum(path.is_dir() for path in (tmp_path / "numbers").iterdir()) == 4


def test_handles_out_of_order_and_duplicate_updates(spark, tmp_path, odd_tables):
    tables = TableStore(spark, write_edge_case_tables(tmp_path / "tables"))
    run_store = TableStore(spark, tmp_path / "run")
    updates_df = tables.input("creative_updates")
    phases.store_features(tables, run_store)
    for batch_df in (
        updates_df.where("day(reported_at) >= 2"),
        updates_df.where("day(reported_at) <= 2"),
    ):
        features_df = refresh.refresh_stored_features(tables, run_store, batch_df)
        ads_df = refresh.apply_ad_updates(tables, batch_df)
    assert_same_rows(
        ads_df.drop("reported_at").toArrow(),
        run_sql(odd_tables, updates_sql.UPDATED_ADS),
    )
    expected = run_sql(odd_tables, updates_sql.REFRESHED_FEATURES).drop_columns(
        "touched"
    )
    assert_same_rows(features_df.drop("touched").toArrow(), expected)


def test_failed_replace_leaves_table_intact(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(10))
    failing_predicate = isnull(assert_true(col("id") < 8, "stopped halfway"))
    with pytest.raises(Exception, match="stopped halfway"):
        store.replace("numbers", store.read("numbers").where(failing_predicate))
    assert store.read("numbers").count() == 10
    (tmp_path / "numbers" / "v00000002.json").write_text(
        '{"parts": ["deliberately cut sh'
    )
    store.replace("numbers", store.read("numbers").where("id < 3"))
    TableStore(spark, tmp_path).discard_superseded("numbers", keep=1)
    assert store.read("numbers").count() == 3
    assert (tmp_path / "numbers" / "v00000001.json").exists()
