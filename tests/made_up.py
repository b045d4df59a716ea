"""Synthetic test tables. No name, address or measurement here belongs to a real person."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from vitalake.tables import SOURCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
}

_LAB_TABLES = ("blood_sugar_readings", "cholesterol_readings", "sodium_readings")

# Synthetic adversarial strings that stress trimming and CSV/JSON handling.
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "NULL",
        "\\N",
        '"',
        '""',
        "a,b",
        'say "ah"',
        "back\\slash\\",
        '\\"',
        "#note",
        "\0",
    ),
    *(
        "\ttab\t",
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\N{NO-BREAK SPACE} padded\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "\N{BYTE ORDER MARK}x",
        "e\N{COMBINING ACUTE ACCENT}",
        "再測定",
        "🙂",
        "long " * 9000,
    ),
)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of a source, batch or snapshot table. Omitted columns default to null."""
    columns = dict(
        SOURCE_TABLES[name.removesuffix("_batches").removesuffix("_snapshot")].columns
    )
    if name.startswith("sodium_readings_"):
        columns["specimen"] = "string"
    if name.endswith("_batches"):
        columns["batch_no"] = "int"

    def cast_value(column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and "decimal" in columns[column]
            else value
        )

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet; omitted ones are empty. Pass ``<table>_snapshot`` to set any source table's snapshot."""
    lab_snapshots = []
    for table in SOURCE_TABLES:
        for name in (table, f"{table}_batches", f"{table}_snapshot"):
            arrow_table = make_arrow_table(name, tables.get(name, []))
            if name.endswith("_snapshot") and table in _LAB_TABLES:
                lab_snapshots.append(
                    arrow_table.append_column(
                        "table_name", pa.array([table] * len(arrow_table), pa.string())
                    )
                )
            else:
                pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    pq.write_table(
        pa.concat_tables(lab_snapshots * 2, promote_options="default"),
        output_dir / "lab_readings_snapshot.parquet",
    )
    return str(output_dir)


def _boundary_values(*thresholds: float, step: float = 0.01) -> list[float]:
    return [
        round(threshold + offset, 2)
        for threshold in thresholds
        for offset in (-step, 0, step)
    ]


def _boundary_timestamps() -> list[datetime]:
    """Return timestamps separated by each rule's interval, both exactly and plus or minus one microsecond."""
    anchors = [
        datetime(1969, 12, 31, 23, 45),
        datetime(2021, 3, 14, 2, 30),
        datetime(2022, 6, 30),
        datetime(2023, 8, 31),
        datetime(2024, 2, 29),
        datetime(2024, 5, 31),
    ]
    intervals = [
        timedelta(hours=hours)
        for hours in (
            0,
            0.5,
            1,
            4,
            24,
            72,
            30 * 24,
            31 * 24,
            90 * 24,
            365 * 24,
            730 * 24,
        )
    ]
    return [
        anchor + interval + timedelta(microseconds=offset)
        for anchor in anchors
        for interval in intervals
        for offset in (-1, 0, 0, 1)
    ]


_EDGE_CASE_VALUES = {
    "first_name": [
        "Ana",
        " ana\N{EM SPACE}",
        "Anna",
        "ÅNA",
        "Ana\t",
        "Bo",
        "İΣ",
        "",
        "A" * 120,
    ],
    "last_name": [
        "Lee",
        "LEE ",
        "Le",
        "Léé",
        "L🙂e",
        "Ana Lee",
        "Quist",
        "Quisst",
        " ",
    ],
    "email": [
        "",
        " ",
        "É@x.example",
        " é@X.example ",
        *(f"p{number}@x.example" for number in range(90)),
    ],
    "date_of_birth": [
        date(2024 - age, 12, 31)
        for age in (-66, 17, 18, 34, 35, 54, 55, 64, 65, 124, 524)
    ],
    "gender": [
        "Male",
        "Female",
        "Other",
        "Prefer not to say",
        "male",
        " Female",
        "",
        "All",
    ],
    "checkup_type": ["Annual", " routine ", ""],
    "height_cm": [200] * 12 + [0, -1, 101, 172.5, 250, 250.01, 999.99],
    "weight_kg": [
        *_boundary_values(74, 99.6, 100, 119.6, 120, 139.6, 140, 159.6, 160),
        *[100] * 30,
        0,
        9.99,
        999.99,
    ],
    "systolic_pressure": [
        *_boundary_values(70, 120, 130, 140, 180, 300, step=1),
        0,
        2**31 - 1,
    ],
    "diastolic_pressure": [
        *_boundary_values(40, 80, 90, 120, 200, step=1),
        60,
        70,
        -(2**31),
    ],
    "heart_rate": _boundary_values(
        30, 50, 55, 60, 100, 105, 110, 120, 220, 250, step=1
    ),
    "glucose_level": [
        *_boundary_values(20, 54, 70, 99, 100, 125, 126, 140, 199, 200, 400, 600),
        *[110, 150] * 6,
        -9999.99,
    ],
    "measurement_type": ["fasting"] * 4
    + ["random", "post_meal", "oral_glucose_tolerance", " Fasting ", "bedtime", ""],
    "total_cholesterol": [
        *_boundary_values(100, 140, 200, 239, 240, 500),
        41,
        -41,
        9999.99,
    ],
    "ldl_cholesterol": _boundary_values(40, 100, 129, 130, 159, 160, 189, 190, 400),
    "hdl_cholesterol": [*_boundary_values(20, 40, 59, 60, 150), 0, -1],
    "triglycerides": _boundary_values(30, 150, 199, 200, 499, 500, 2000),
    "fasting_hours": [-1, 5, 6, 8, 9, 99],
    "sodium_level": [
        *_boundary_values(100, 120, 125, 130, 134, 135, 145, 146, 150, 160, 170, 200),
        -9999.99,
    ],
    "test_type": [
        "Standard",
        "Electrolyte Panel",
        "Basic Metabolic Panel",
        " Standard ",
        "bedside",
        "",
    ],
    "notes": EDGE_CASE_STRINGS,
    **dict.fromkeys(
        ["created_at", "updated_at", "checkup_date", "measurement_time"],
        _boundary_timestamps(),
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write tables with boundary values, ties, nulls, duplicates and orphans, with a third of rows skewed to one parent key."""
    rng = random.Random(seed)
    row_counts = dict.fromkeys(SOURCE_TABLES, 1200) | {
        "customers": 90,
        "medical_checkups": 700,
    }
    tables = {}
    for name, table in SOURCE_TABLES.items():

        def sample_value(column: str) -> object:
            if rng.random() < 0.04:
                return None
            if table.parent and column == table.parent.key:
                return (
                    0
                    if rng.random() < 1 / 3
                    else rng.randrange(-8, row_counts[table.parent.name] + 8)
                )
            return rng.choice(_EDGE_CASE_VALUES[column])

        def make_row(key: int) -> dict:
            return {
                column: key if column == table.key else sample_value(column)
                for column in table.columns
            }

        rows = {key: make_row(key) for key in range(-5, row_counts[name])}
        if name == "medical_checkups":
            rows[0] |= {
                "customer_id": 0,
                "checkup_date": datetime(2022, 6, 30),
                "height_cm": 200,
                "weight_kg": 80,
            }
        for key in rng.sample(range(2, row_counts[name]), row_counts[name] // 10):
            rows[key] = rows[rng.choice([1, key - 1])] | {table.key: key}
        tables[name] = list(rows.values())

        batch_rows = []
        for batch_index, batch_no in enumerate((0, 2, 3, 7)):
            for key in rng.sample(range(row_counts[name] + 20), row_counts[name] // 8):
                updates = {
                    column: sample_value(column)
                    for column in rng.sample(list(table.columns)[1:], rng.randrange(3))
                }
                if rng.random() < 0.3:
                    updates[table.cursor] = datetime(
                        2027, 1, batch_index + rng.randrange(1, 4)
                    )
                rows[key] = (rows.get(key) or make_row(key)) | updates
                added_columns = (
                    {"specimen": "serum"}
                    if name == "sodium_readings" and batch_no > 2
                    else {}
                )
                batch_rows += [
                    rows[key] | added_columns | {"batch_no": batch_no}
                ] * rng.choice([1, 1, 1, 3])
        rng.shuffle(batch_rows)
        tables[f"{name}_batches"] = batch_rows
        snapshot_rows = [
            row | ({"created_at": None} if key % 17 == 1 else {})
            for key, row in rows.items()
            if key % 11
        ]
        tables[f"{name}_snapshot"] = [*snapshot_rows, {table.key: 10**6}]
    return write_tables(output_dir, **tables)
