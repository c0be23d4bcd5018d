"""End-to-end CLI test, from CSV input to the dashboard, for a non-default region."""

import pytest

from adstrata.cli import SCORES_TABLE, main
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.files import write_csv
from adstrata.sources.store import TableStore


def test_cli_runs_end_to_end_from_csv_to_dashboard(
    spark, small_tables, tmp_path, capsys
):
    download_dir, tables_dir, output_dir = (
        str(tmp_path / name) for name in ("download", "output/tables", "output")
    )
    for source in REPORT_SOURCES:
        write_csv(
            TableStore(spark, small_tables).input(source), f"{download_dir}/{source}"
        )
    main(["audit", download_dir])
    main(["load", f"{download_dir}/geo_spend", tables_dir])
    main(
        [
            "dashboard",
            download_dir,
            output_dir,
            "--region",
            "TX",
            "Texas",
            "--approximate",
        ]
    )
    main(
        [
            "run",
            tables_dir,
            output_dir,
            "--region",
            "TX",
            "Texas",
            "--approximate",
            "--resume",
        ]
    )
    main(
        [
            "score",
            tables_dir,
            output_dir,
            "--region",
            "TX",
            "Texas",
            "--run",
            output_dir,
        ]
    )
    main(["stream", tables_dir, output_dir, "cadence"])
    assert "kmeans_silhouette" in capsys.readouterr().out
    source_df, loaded_df = (
        TableStore(spark, path).input("creative_stats")
        for path in (small_tables, tables_dir)
    )
    assert loaded_df.count() == source_df.count()
    texas_ads_df = source_df.where("geo_targeting_included ILIKE '%texas%'")
    expected_df = (
        TableStore(spark, small_tables)
        .input("advertiser_stats")
        .join(texas_ads_df, "advertiser_id", "left_semi")
    )
    dashboard_df = TableStore(spark, output_dir).read("advertiser_features")
    assert (
        dashboard_df.where("display_archetype IS NOT NULL").count()
        == expected_df.count()
    )
    assert TableStore(spark, output_dir).exists("weekly_cadence")
    scored_df = dashboard_df.join(
        TableStore(spark, output_dir).read(SCORES_TABLE), "advertiser_id"
    )
    assert scored_df.where("segment = kmeans_cluster").count() == expected_df.count()
    with pytest.raises(FileNotFoundError, match="no file of advertiser_stats"):
        main(["dashboard", f"{download_dir}/geo_spend", output_dir])
