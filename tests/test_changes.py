"""Tests for retractions, change feeds and incrementally maintained metrics. All ad data is synthetic."""

import math
import random
import shutil
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit, upper

from adstrata import cli
from adstrata.operators import features
from adstrata.operators.changes import SUMS, merge_sums, exact_sums, net_changes, total
from adstrata.plans import refresh
from adstrata.plans.refresh import AD_TABLE
from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.sources.store import TableStore
from adstrata.streaming import changes, measures
from adstrata.streaming.feeds import read_feed
from tests.comparing import assert_same_rows
from tests.odd_tables import write_edge_case_tables


def total_parquet_bytes(directory):
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def test_sparse_update_has_low_write_amplification(spark, tmp_path):
    store = TableStore(spark, tmp_path / "here")
    store.replace(
        "rows",
        spark.range(0, 200_000, 1, 8).selectExpr("id", "sha2(string(id), 256) AS text"),
    )
    initial_bytes = total_parquet_bytes(tmp_path)
    store.update(
        "rows",
        lambda df: df.where("id % 100 = 0"),
        lambda df: df.withColumn("text", upper("text")),
    )
    assert total_parquet_bytes(tmp_path) - initial_bytes < 0.02 * initial_bytes

    shutil.copytree(tmp_path / "here", tmp_path / "else where")
    copied_df = TableStore(spark, tmp_path / "else where").read("rows")
    changed_count_expr = "count_if(text != sha2(string(id), 256))"
    assert copied_df.selectExpr(
        "count(*)", "count(DISTINCT id)", changed_count_expr
    ).first() == (200_000, 200_000, 2_000)


def test_change_feed_reconstructs_every_version_across_write_types(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("adstrata.sources.store.MAX_RETRACTED_ROWS", 40)
    store, snapshots = TableStore(spark, tmp_path), {}

    def make_range_df(*bounds):
        return spark.range(*bounds, 1, 4).selectExpr(
            "nullif(id DIV 2, 3) AS id", "int(id % 7 = 0) AS hits"
        )

    def update_hits(condition):
        return store.update(
            "rows",
            lambda df: df.where(condition),
            lambda df: df.selectExpr("id", "1 hits"),
        )

    def simulate_failed_write():
        with pytest.raises(Exception, match="stopped halfway"):
            store.replace(
                "rows",
                make_range_df(0, 9).where(
                    isnull(assert_true(col("id") < 2, "stopped halfway"))
                ),
            )
        (tmp_path / "rows" / f"v{max(snapshots) + 1:08d}.json").write_text(
            '{"parts": ["deliberately cut sh'
        )

    writes = [
        lambda: make_range_df(0, 200).write.parquet(store.path("rows.parquet")),
        lambda: update_hits("id % 10 = 0"),
        lambda: store.append("rows", make_range_df(190, 210)),
        simulate_failed_write,
        lambda: update_hits("id < 20 OR id IS NULL"),
        lambda: store.update(
            "rows", lambda df: df.where("id IN (10, 90, 91)"), lambda df: df.limit(0)
        ),
        lambda: store.replace("rows", store.read("rows")),
        lambda: store.replace("rows", make_range_df(100, 300)),
    ]
    for step, write in enumerate(writes):
        write()
        snapshots[store.versions("rows")[-1]] = Counter(store.read("rows").collect())
        if step % 3 == 1:
            changes.publish_changes(store, "rows", store).awaitTermination()
            # Simulate a crash before the last micro-batch is committed to the checkpoint.
            max(tmp_path.glob("progress/*/commits/[0-9]*")).unlink()
            max(tmp_path.glob("progress/*/commits/.[0-9]*.crc")).unlink()
    feed_rows = store.read(changes.change_feed_name("rows")).collect()
    for version, snapshot in snapshots.items():
        added, retracted = (
            Counter(
                row[2:] for row in feed_rows if row[0] <= version and row[1] == sign
            )
            for sign in (1, -1)
        )
        assert added == snapshot + retracted
    assert len({row[:1] + row[2:] for row in feed_rows}) == len(set(feed_rows))
    # Version 3 is uncommitted, 5 is the compaction after 4, and 7 rewrites identical rows.
    assert store.versions("rows") == [0, 1, 2, 4, 5, 6, 7, 8]
    assert {row.table_version for row in feed_rows} == {0, 1, 2, 4, 6, 8}


def test_reads_ad_update_changes_without_scanning_base_table(spark, tmp_path):
    store = TableStore(spark, write_edge_case_tables(tmp_path / "tables"))
    original_df = store.input(AD_TABLE)
    refresh.apply_ad_updates(store, store.input("creative_updates"))
    added_df, retracted_df = store.turnover(AD_TABLE, 1)
    assert not set(original_df.inputFiles()) & {
        *added_df.inputFiles(),
        *retracted_df.inputFiles(),
    }
    assert Counter(original_df.union(added_df).collect()) == Counter(
        store.input(AD_TABLE).union(retracted_df).collect()
    )


def test_keep_replaced_preserves_results_for_nulls_duplicates_and_empty_updates(
    spark, tmp_path
):
    input_df = create_local_df(
        spark,
        [("a", 1), ("a", 1), (None, 1), ("", 2), (None, None), ("b", 3)],
        "text string, id int",
    )
    ids_df = create_local_df(spark, [(1,), (2,)], "id int")
    selectors = [
        lambda df: df.join(ids_df, "id", "left_semi"),
        lambda df: df.where("id IS NULL OR id = 1"),
        lambda df: df.join(ids_df.where("id > 5"), "id", "left_semi"),
    ]

    def run_updates(keep_replaced):
        store = TableStore(spark, tmp_path / str(keep_replaced))
        input_df.write.parquet(store.path("rows.parquet"))
        for version, selector in enumerate(selectors, 1):
            updated_df = store.update(
                "rows",
                selector,
                lambda df: df.withColumn("seen", lit(True)),
                keep_replaced=keep_replaced,
            )
            for df in (updated_df, *store.turnover("rows", version)):
                yield None if df is None else (df.columns, Counter(df.collect()))

    assert list(run_updates(keep_replaced=True)) == list(
        run_updates(keep_replaced=False)
    )


def test_compaction_rewrites_only_files_with_many_retracted_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    original_files = set(store.replace("rows", spark.range(0, 100, 1, 10)).inputFiles())
    store.update(
        "rows", lambda df: df.where("id < 15 OR id % 10 = 0"), lambda df: df.limit(0)
    )
    compacted_df = store.compact("rows")
    assert len(original_files & set(compacted_df.inputFiles())) == 8
    assert sorted(row.id for row in compacted_df.collect()) == [
        i for i in range(15, 100) if i % 10
    ]


def test_both_streaming_rollups_match_batch_after_update_and_reload(spark, tmp_path):
    input_store = TableStore(spark, write_edge_case_tables(tmp_path / "tables"))
    output_store = TableStore(spark, tmp_path / "out")
    ads_df = input_store.input(AD_TABLE)
    writes = [
        lambda: None,
        lambda: refresh.apply_ad_updates(
            input_store, input_store.input("creative_updates")
        ),
        lambda: input_store.append(AD_TABLE, ads_df.where("ad_type = 'VIDEO'")),
        lambda: input_store.replace(
            AD_TABLE, ads_df.where("hash(advertiser_id) % 3 != 0")
        ),
    ]
    for write in writes:
        write()
        expected, *_ = run_in_parallel(
            spark,
            features.creative_rollup(input_store.input(AD_TABLE)).toArrow,
            lambda: measures.track_creative_rollup(
                read_feed(input_store, AD_TABLE), output_store
            ).awaitTermination(),
        )
        cli.main(["changes", input_store.root, output_store.root])
        assert_same_rows(
            output_store.read(measures.CREATIVE_ROLLUP).toArrow(), expected
        )
        assert_same_rows(
            output_store.read(changes.CURRENT_ROLLUP).drop(SUMS).toArrow(), expected
        )


def test_net_changes_handles_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr("adstrata.operators.changes.COPIES_PER_PIECE", 7)
    added_df = spark.range(70).selectExpr("if(id < 50, 1, NULL) AS value")
    retracted_df = spark.range(44).selectExpr("if(id < 1, 1, NULL) AS value")
    assert Counter(net_changes(added_df, retracted_df).collect()) == {
        (1, 1): 49,
        (-1, None): 23,
    }


def test_retracted_values_cancel_exactly_in_sums(spark):
    rng = random.Random(0)
    retained_values = {
        key: [rng.uniform(-1, 3) * 10.0 ** rng.randint(-key, key) for _ in range(50)]
        for key in (0, 9, 300)
    }
    retained_values |= {
        1: [5e-324, 1e-320],
        2: [math.inf, 1.0],
        3: [2.0**power for power in range(-16, 33)],
    }
    retracted_rows = [
        (key, value)
        for key in (*retained_values, 4)
        for value in (1.7e308, 1e30, -math.inf, math.inf, 1 / 3, None)
    ]

    def compute_signed_sums(rows, sign):
        signed_df = create_local_df(spark, rows, "key int, value double").withColumn(
            "change", lit(sign)
        )
        return exact_sums(signed_df, "key", [col("value")])

    added_sums_df = compute_signed_sums(
        [
            *retracted_rows,
            *(
                (key, value)
                for key, values in retained_values.items()
                for value in values
            ),
        ],
        1,
    )
    actual = dict(
        merge_sums("key", added_sums_df, compute_signed_sums(retracted_rows, -1))
        .select("key", total(0))
        .collect()
    )
    assert (actual.pop(2), actual.pop(4)) == (math.inf, 0.0)
    assert actual == pytest.approx(
        {key: float(sum(map(Fraction, retained_values[key]))) for key in actual},
        rel=1e-15,
        abs=0,
    )
