"""Generators for a small data folder covering many edge cases. All rows are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from indicator_mart import schemas

TABLES_BY_ENTRY = {
    "raw_feed": schemas.RAW_FEED,
    "feed_files": schemas.FEED_FILES,
    "obs_revisions": schemas.REVISIONS,
    "indicator_catalog": schemas.INDICATOR_CATALOG,
    "country_meta": schemas.COUNTRY_META,
    "programme_map": schemas.PROGRAMME_MAP,
    "sex_codes": schemas.SEX_CODES,
    "stored_fact": schemas.FACT,
    "stored_country": schemas.DIM_COUNTRY,
    "stored_indicator": schemas.DIM_INDICATOR,
}

_COUNTRIES = ["HOT"] * 6 + [
    "A",
    "a",
    "B",
    "B2",
    "C",
    "D",
    "E",
    "É",
    "\U0001f30d",
    "ｚ",
    "",
    "LOST",
]
_INDICATORS = (
    ["CME_MRY0T4"] * 4 + ["IM_DTP3"] * 2 + ["POP_BIRTHS", "007", "a/b=c ", "", "LOST"]
)
_SEXES = ["_T"] * 5 + ["F", "M"] * 2 + ["_U", "", "_T "]
_YEARS = [1970, 1984, 1985, 1994, 1995, 2004, *range(2014, 2025), 2024, 2024]
_EDGE_CASE_VALUES = [
    None,
    None,
    0.0,
    -0.0,
    -3.0,
    3.0,
    50.0,
    50.0,
    100.0,
    1e-300,
    1.005,
    4096.0,
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "raw_feed": [_random_feed_row(rng, seq) for seq in _ids(rng, 1500)],
        "stored_fact": [
            (row_id, *_random_observation(rng)) for row_id in _ids(rng, 6000)
        ],
        "obs_revisions": _random_revisions(rng),
        "indicator_catalog": [
            ("CME_MRY0T4", "Survival"),
            ("IM_DTP3", "Vaccines"),
            ("SS", "Vaccines"),
            ("NEVER", "Play"),
        ],
        "country_meta": [
            ("A", "North", "Low"),
            ("B", None, "High"),
            ("HOT", "South", None),
        ],
        "programme_map": [
            ("Survival", "Health"),
            ("Vaccines", "Health"),
            ("Play", "Learning"),
        ],
        "sex_codes": [("F", "Female"), ("M", "Male"), ("_T", "Total")],
        "stored_country": [
            ("HOT", "Hotland", "South", None),
            ("A", "Alpha", "North", "Low"),
            ("a", "alpha", "North", "Low"),
            ("B", "Twin", None, "High"),
            ("B2", "Twin", "Unknown", "Unknown"),
            ("C", "", None, None),
            ("D", "Delta", "", "High"),
            ("É", "Île", "North", "Low"),
            ("\U0001f30d", "\U0001f30d", "North", "High"),
            ("ｚ", "ｚ", "South", "Low"),
            ("", "Nameless", "South", "High"),
            ("IDLE", "Idle", "South", "Low"),
        ],
        "stored_indicator": [
            ("CME_MRY0T4", "Mortality", "per 1,000", "Survival"),
            ("IM_DTP3", "Third dose", "%", "Vaccines"),
            ("POP_BIRTHS", "Births", "Persons", "Survival"),
            ("007", "Numeric code", None, "Retired"),
            ("a/b=c ", "Path-like code", "", "Retired"),
            ("UNUSED", "Unused", "%", "Play"),
        ],
    }


def write_data_folder(
    folder: Path, rows_by_entry: Mapping[str, Sequence[tuple]]
) -> str:
    """Write a data folder with three files per table. Omitted tables are written empty."""
    for entry in TABLES_BY_ENTRY:
        for part in range(3):
            write_part(folder, entry, part, rows_by_entry.get(entry, [])[part::3])
    return str(folder)


def write_part(folder: Path, entry: str, part: int, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(TABLES_BY_ENTRY[entry].schema.toNullable())
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Write to a hidden file and rename it, so a running stream never sees a partial file.
    temp_path = folder / f"{entry}.parquet" / f".part-{part}"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, temp_path)
    temp_path.rename(temp_path.with_name(f"part-{part}.parquet"))


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate unique, shuffled IDs with negative values, dense runs and large gaps."""
    ids = [
        *range(-count // 4, count // 4),
        *rng.sample(range(count, 10**6), count // 4),
    ]
    ids += rng.sample(range(10**6, 2**50), count // 4)
    rng.shuffle(ids)
    return ids


def _random_feed_row(rng: random.Random, seq: int) -> tuple:
    numbers = ["1.5", " 2 ", "\t3e1\n", "+.5", "5.", "-0", "7", "12.25", "", " ", None]
    numbers += [
        "NaN",
        "1,234",
        "12d",
        "0x1p3",
        "1_0",
        "<5",
        " >9",
        "+-1",
        ".",
        "1e",
        "٣",
        "1\xa0",
    ]
    bounds = [*numbers, "inf", "-Infinity", "+INF", "1e999"]
    areas = ["HOT: Hotland"] * 6 + [
        "A: Alpha",
        "A: Alpha: renamed",
        "B: Twin",
        "B2: Twin",
        "C: ",
    ]
    areas += [": Nameless", "N:: New", "É: Île", "A", "A:Alpha", "", None]
    indicators = ["CME_MRY0T4: Mortality"] * 6 + [
        "CME_MRY0T4: Deaths: new",
        "IM_DTP3: ",
    ] * 2
    indicators += [
        "IM_DTP3",
        " im_dtp3 : x",
        "\tIM_DTP3: x",
        "ß: x",
        "OTHER: x",
        ": x",
        "",
        None,
    ]
    periods = [
        "1994",
        "2004-05",
        " 2014 ",
        "2024",
        "2024-Q2",
        "+2024",
        "2024 -1",
        "0002024",
    ] * 3
    periods += [
        "-5",
        "-5-1",
        "2147483647",
        "2147483648",
        "2000.0",
        "2000Q1",
        "٢٠٢٤",
        "",
        None,
    ]
    return (
        seq,
        rng.choice(areas),
        rng.choice(indicators),
        rng.choice(
            ["_T: Total"] * 5 + ["F: Female", "M", "M:Male", "_T : Total", "", None]
        ),
        rng.choice(periods),
        rng.choice(numbers),
        rng.choice(bounds),
        rng.choice(bounds),
        rng.choice(["PC: %", "PM: per 1,000: at risk", "%", "X: ", "", None]),
        rng.choice([' a, "b"\n\\ ', "", None]),
        rng.choice(
            ["R: Reported", "E: Estimated: smoothed", "L:Low", "X: ", ": : z", "", None]
        ),
    )


def _random_observation(rng: random.Random) -> tuple:
    year, sex = rng.choice(_YEARS), rng.choice(_SEXES)
    # Exclude infinities from the snapshot year, where they would dominate a plain mean.
    edge_values = _EDGE_CASE_VALUES + ([] if year == 2024 else [math.inf, -math.inf])
    value = rng.choice(edge_values) if rng.random() < 0.3 else rng.uniform(1, 120)
    bounds = [rng.choice([None, None, value, 0.0, 40.0, 60.0, 200.0]) for _ in "lu"]
    metadata = [
        rng.choice(["Census", "", None]),
        rng.choice(["Reported", "Estimated", "", None]),
    ]
    return (
        rng.choice(_COUNTRIES),
        rng.choice(_INDICATORS),
        sex,
        year,
        value,
        *bounds,
        *metadata,
    )


def _random_revisions(rng: random.Random) -> list[tuple]:
    # Daylight saving time starts in New York on this night.
    start = datetime(2025, 3, 8, 23)
    second = timedelta(seconds=1)
    rows = []
    for revision_id in _ids(rng, 900):
        issued_at = (
            start
            + rng.randrange(12) * 1800 * second
            + rng.choice([0, 0, 1e-6]) * second
        )
        delay = rng.choice([-60, 60, 86400, 86400.000001, 3e6]) * second
        values = [
            None if rng.random() < 0.02 else value for value in _random_observation(rng)
        ]
        row = (revision_id, issued_at, issued_at + delay, rng.random() < 0.2, *values)
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows
