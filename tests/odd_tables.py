"""Small input tables made up mostly of edge cases. All names, IDs and values are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from adstrata.schema import INPUT_TABLES

EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-0",
    " 40 ",
    "+7.5",
    "-3",
    "1.2e+04",
    "5.",
    ".5",
    "\u00a012\t",
    "7\n",
    "1,200",
    "$5",
]
EDGE_CASE_NUMBERS += ["4d", "1_000", "NaN", "inf", "1e999", "0x10", "٤٢", "1 2"]
IMPRESSIONS = [
    None,
    "",
    "0",
    "0-0",
    "500 - 1500",
    "≥10000000",
    ">= 4000",
    "≥≥900",
    "≥ =5",
    "≥-5",
    "2e4",
    "-70",
]
IMPRESSIONS += [
    "1-5-9",
    "3e-2",
    "12,000",
    ">5000",
    "8000-",
    "\u00a07000-8000\t",
    "+1-+3",
    "1e999-1",
    "10k-100k",
]
AGES = [
    None,
    "",
    "Not targeted",
    "Not targeted ",
    "Unknown age",
    "18-24, 25-34, Unknown age",
    "18-24,18-24",
]
AGES += [
    "35-44, 55-64, ≥65",
    "18-24, 45-54, 65+",
    " 55-64 ,\t≥65",
    "25-34,35-44,",
    "18-24; 25-34",
    ",,",
]
GENDERS = [
    None,
    "",
    "Not targeted",
    "Male",
    "Female",
    "female",
    "Male,Male",
    "Female,\u00a0Male",
    " Female\t",
]
GENDERS += ["Female, Unknown gender", "Not Male"]
GEO_TARGETS = [
    "California,United States",
    "CALIFORNIA",
    "Baja california,Mexico",
    "California,,",
    "CA-,CA- (x),California",
]
GEO_TARGETS += [
    "CA-3 (old map),\u00a0CA-3 ,CA-03,ca-3,California",
    "CA-1 (a, CA-2),California,TX-9,Texas",
]
GEO_TARGETS += [
    None,
    "",
    " ",
    "Califórnia",
    "CALİFORNIA",
    "West Virginia,VA-2",
    "Arkansas",
    "\u212aansas",
    "Guam",
]
WEEKS = [
    "2024-01-01",
    "2024-01-03",
    "2024-01-07",
    "2024-01-08",
    "2024-02-29",
    "2023-02-29",
    "2024-1-8",
    None,
]
WEEKS += ["", "01/08/2024", " 2024-01-08", "2024-01-08 00:00:00"]
NAMES = [
    None,
    " padded ",
    'Quote "and", comma',
    "Line\nbreak",
    "Back\\slash\\",
    "Café 東京",
    "Shared",
    "Shared",
]
STATES = {
    "CA": "California",
    "TX": "Texas",
    "VA": "Virginia",
    "KS": "Kansas",
    "OH": "Ohio",
    "UT": "Utah",
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Missing tables are written empty and missing values as null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        write_rows(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def generate_edge_case_rows(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for 70 advertisers, with a hot key (a third of the rows), eight identical profiles and null IDs."""
    rng = random.Random(seed)
    ids = [f"AR{number:03d}" for number in range(70)]
    inactive_ids, active_ids = ids[:8], ids[8:]

    def sample_advertiser_id():
        return (
            active_ids[0]
            if rng.random() < 1 / 3
            else rng.choice([*active_ids, None, "AR unregistered"])
        )

    def sample_numeric_string():
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.4
            else str(rng.randrange(10 ** rng.randint(1, 8)))
        )

    def generate_ad():
        return {
            "ad_id": rng.choice([None, *(f"CR{rng.randrange(500)}" for _ in range(9))]),
            "ad_type": rng.choice(["VIDEO", "TEXT", "IMAGE", "video", " TEXT", None]),
            "advertiser_id": sample_advertiser_id(),
            "num_of_days": rng.choice([*EDGE_CASE_NUMBERS, "-2.9", "1e19", "3", "30"]),
            "impressions": rng.choice([*IMPRESSIONS, "1000-2000", "3000-4000"]),
            "age_targeting": rng.choice(AGES),
            "gender_targeting": rng.choice(GENDERS),
            "geo_targeting_included": rng.choice(GEO_TARGETS),
            "spend_range_min_usd": rng.choice([None, 0, 100, 901]),
            "spend_range_max_usd": rng.choice([None, 100, 1000, 50_000]),
        }

    ads = [generate_ad() for _ in range(700)]
    ads += [
        {"ad_id": f"CR{i}", "advertiser_id": i, "geo_targeting_included": "California"}
        for i in inactive_ids
    ]
    ads += [
        {**generate_ad(), "advertiser_id": i, "geo_targeting_included": "Ohio"}
        for i in active_ids[:3]
    ]
    weekly_spend = [
        {
            "advertiser_id": sample_advertiser_id(),
            "week_start_date": rng.choice(WEEKS),
            "spend_usd": sample_numeric_string(),
        }
        for _ in range(250)
    ]
    geo_spend = [
        {
            "advertiser_id": sample_advertiser_id(),
            "country": rng.choice(["US", "US", "us", None]),
            "country_subdivision_primary": rng.choice(
                ["CA", "California", "ca", "TX", "Texas", "", None]
            ),
            "spend_usd": sample_numeric_string(),
        }
        for _ in range(250)
    ]
    updates = [
        {
            "update_id": update_id,
            "reported_at": datetime(2025, 1, rng.randint(1, 3)),
            **generate_ad(),
        }
        for update_id in rng.sample(range(1000), 120)
    ]
    stats = [
        {
            "advertiser_id": i,
            "advertiser_name": rng.choice(NAMES),
            "total_creatives": sample_numeric_string(),
            "spend_usd": sample_numeric_string(),
        }
        for i in active_ids[:-2]
    ]
    labels = [
        {
            "advertiser_id": i,
            "segment_a": rng.choice([-1, 2, 7]),
            "segment_b": rng.choice([0, 1, 3, 4, 9]),
        }
        for i in ids[:60]
    ]
    labels[8]["segment_a"] = 40
    return {
        "advertiser_stats": stats
        + [{"advertiser_id": i} for i in (*inactive_ids, "AR without ads")],
        "creative_stats": ads + ads[:20],
        "weekly_spend": weekly_spend + weekly_spend[:10],
        "advertiser_geo_spend": geo_spend + geo_spend[:10],
        "last_updated": [{"report_data_updated_time_pt": "2025-01-05 06:15:00"}],
        "creative_updates": updates + updates[:5],
        "advertiser_labels": labels,
        "state_codes": [
            {"state_code": code, "state_name": name} for code, name in STATES.items()
        ],
    }


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(output_dir, generate_edge_case_rows())
