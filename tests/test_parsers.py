"""Example-based tests for the column expressions that parse raw strings. All values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from adstrata.functions import ads, text
from adstrata.operators import creatives
from adstrata.runtime import create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_cases(column_fn, cases):
        df = create_local_df(
            spark, [(value,) for value in cases], "given string"
        ).repartition(1)
        assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_to_number(check):
    valid_cases = {
        " 40 ": 40,
        "+7.5": 7.5,
        "-3": -3,
        "1.2e+04": 12000,
        " 5.\t": 5,
        ".5": 0.5,
        "9" * 20: 1e20,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1,200",
        "$5",
        "4d",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        ".",
        "1e",
        "- 1",
        "١٢",
    ]
    check(text.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_whole_number(check):
    valid_cases = {
        "100": 100,
        "100.0": 100,
        "1e3": 1000,
        " -7 ": -7,
        "0e999999999": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    valid_cases |= {
        str(-(2**63)): -(2**63),
        "9007199254740993": 9007199254740993,
        "1e18": 10**18,
    }
    invalid_inputs = [
        None,
        "x",
        "1.5",
        "1e-30",
        str(2**63),
        "9007199254740993.5",
        "1e300",
        "1e999999999",
    ]
    check(text.to_whole_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_truncate_to_bigint(check):
    cases = {"2.9": 2, "-2.9": -2, "1e19": None, "-1e19": None, str(2**63): None}
    check(lambda col: text.truncate_to_bigint(text.to_number(col)), cases)


def test_impressions_midpoint(check):
    valid_cases = {
        "6000-7000": 6500,
        "10 - 21": 15.5,
        "≥10000000": 1.5e7,
        ">= 200": 300,
        "≥≥5": 7.5,
    }
    valid_cases |= {" 1200 ": 1200, "1e3": 1000}
    invalid_inputs = [
        None,
        "",
        "n/k",
        "-5",
        "5-",
        "1-2-3",
        "1,000",
        "1e-5",
        "1-2e-5",
        "1e-5-2",
    ]
    invalid_inputs += [">5000", "2000–3000", "≥", "≥ =5"]
    check(ads.impressions_midpoint, valid_cases | dict.fromkeys(invalid_inputs))


def test_geo_target_and_district_counts(check):
    check(ads.geo_target_count, {None: 0, "": 0, " ": 1, "a,b,": 3, "CA-1 (a, b)": 2})
    district_cases = {None: 0, "California": 0, "CA-12 (US),CA-14 (US),CA-12 (US)": 2}
    district_cases |= {" CA-3 (old map),CA-3,CA-03,ca-3": 2, "x CA-3": 0}
    check(lambda col: ads.count_districts(col, lit("CA")), district_cases)


def test_region_names_ignore_ascii_case_only(check):
    cases = {"arKANSAS": True, "\u212aansas": False, "Kanſas": False, None: None}
    check(lambda col: text.contains_ignore_case(col, "Kansas"), cases)
    check(lambda col: text.ascii_lower(col).contains("kansas"), cases)
    check(
        lambda col: text.contains_ignore_case(col, "St. (x)"),
        {"st. (X)": True, "Sta x": False},
    )


def test_spend_buckets(check):
    cases = {
        "0": "0",
        "-1": "1 - <10k",
        "9999": "1 - <10k",
        "1e4": "10k - 100k",
        "1e5": "100k - 1M",
    }
    cases |= {"1e6": "1M - 10M", "1e7": "> 10M", None: "> 10M"}
    check(lambda col: ads.spend_bucket(text.to_number(col)), cases)


def test_week_start(check):
    valid_cases = {
        "2024-01-01": date(2024, 1, 1),
        "2024-01-07": date(2024, 1, 1),
        "2024-02-29": date(2024, 2, 26),
    }
    check(
        text.week_start,
        valid_cases
        | dict.fromkeys(
            [None, "2023-02-29", "2024-1-8", "2024-01-08 ", "2024-01-08\n"]
        ),
    )


def test_audience_targeting(spark):
    cases = {
        (None, None): (0, 0, 0, 0, 0, 0, 0),
        ("Not targeted", "Not targeted"): (0, 0, 0, 0, 0, 0, 0),
        ("Unknown age", ""): (1, 0, 0, 0, 1, 0, 0),
        ("18-24, 25-34, Unknown age", "Female, Unknown gender"): (1, 1, 0, 0, 1, 1, 0),
        ("18-24,18-24,45-54,65+", "Male,Male"): (1, 0.5, 0.25, 0, 1, 0, 1),
        (" ≥65\t,", "Female, Male"): (1, 0, 0, 0.5, 1, 0, 0),
    }
    df = create_local_df(spark, cases, "age_targeting string, gender_targeting string")
    assert {
        row[:2]: row[2:] for row in creatives.with_audience_targeting(df).collect()
    } == cases
