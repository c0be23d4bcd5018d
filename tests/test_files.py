"""Tests that a CSV file written by multiple tasks is byte-identical to one written by a single task."""

import pytest

from adstrata.sources import files

# Synthetic strings that a CSV writer must quote or could corrupt.
TEXTS = [
    "plain",
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines\r\n",
    "back\\slash",
    "≥ 東京",
    "id,text",
]


@pytest.mark.parametrize("count", [0, 3, 200])
@pytest.mark.parametrize("is_mounted", [True, False])
def test_merges_part_files_into_single_csv_with_one_header(
    spark, tmp_path, monkeypatch, count, is_mounted
):
    rows = [(i // 2, TEXTS[i // 2 % len(TEXTS)]) for i in range(count)]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 12), "id int, text string"
    )
    files.write_csv(df.coalesce(1), str(tmp_path / "single"))
    (expected_path,) = (tmp_path / "single").glob("*.csv")
    if not is_mounted:
        monkeypatch.setattr(files, "qualified", lambda _, path: f"remote://{path}")
    output_path = tmp_path / "odd name 100%" / "all.csv"
    files.write_csv_file(df, str(output_path))
    assert list(output_path.parent.glob("*.csv")) == [output_path]
    assert output_path.read_bytes() == expected_path.read_bytes()


def test_does_not_overwrite_existing_file(spark, tmp_path):
    output_path = tmp_path / "all.csv"
    output_path.write_text("earlier")
    with pytest.raises(FileExistsError):
        files.write_csv_file(spark.range(3), str(output_path))
    assert output_path.read_text() == "earlier"
