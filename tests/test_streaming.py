"""Tests for streaming jobs with manually supplied input, covering out-of-order delivery and failures."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from tests.made_up import make_arrow_table, make_df, write_tables
from vitalake.loading.extract import LatestBatchRows, load_tables
from vitalake.sources.extracts import Extracts
from vitalake.sources.landing import StreamedExtracts
from vitalake.sources.warehouse import Warehouse
from vitalake.streaming import alerts, ingest, jobs, matching, scores, sessions, windows
from vitalake.tables import CHECKUPS, GLUCOSE, LIPIDS, PRESSURE, VERSION_COLUMN

NOON = datetime(2024, 3, 10, 12)


class LandingZone(dict):
    """Map each table name to a streaming DataFrame that reads Parquet files from a landing directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def __missing__(self, name):
        (self.folder / name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(
            make_df(self.spark, name, []).schema
        ).parquet(str(self.folder / name))

    def deliver(self, name, *rows):
        (self.folder / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            self.folder / name / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def test_upsert_ignores_late_arriving_older_batch(spark, landing):
    warehouse = Warehouse(spark)
    name = "medical_checkups_batches"
    for batch_no in (2, 3, 1, 3):
        landing.deliver(
            name, {"checkup_id": 1, "notes": f"from {batch_no}", "batch_no": batch_no}
        )
        run_available_now(
            ingest.build_upsert_writer(CHECKUPS, landing[name], warehouse)
        )
    assert warehouse.raw(CHECKUPS.name).read_versioned().select(
        "notes", VERSION_COLUMN
    ).collect() == [("from 3", 3)]


def test_streaming_upsert_and_batch_merge_share_row_versions(spark, landing, tmp_path):
    warehouse = Warehouse(spark)
    name = "medical_checkups_batches"

    def make_row(checkup_id: int, batch_no: int) -> dict:
        return {
            "checkup_id": checkup_id,
            "notes": f"from {batch_no}",
            "batch_no": batch_no,
        }

    def stream_rows(*rows: dict) -> None:
        landing.deliver(name, *rows)
        run_available_now(
            ingest.build_upsert_writer(CHECKUPS, landing[name], warehouse)
        )

    stream_rows(make_row(1, 3), make_row(2, 3))
    data_dir = write_tables(
        tmp_path,
        medical_checkups_batches=[make_row(1, 3), make_row(2, 2), make_row(3, 3)],
    )
    [merge_result] = load_tables(
        LatestBatchRows(Extracts(spark, data_dir)), warehouse, [CHECKUPS.name]
    )
    assert (merge_result.inserted, merge_result.updated) == (1, 0)
    stream_rows(make_row(1, 1), make_row(3, 1))
    stored_df = warehouse.raw(CHECKUPS.name).read()
    assert stored_df.columns == list(CHECKUPS.columns)
    assert [row.notes for row in stored_df.collect()] == ["from 3"] * 3


def test_backfill_reads_files_in_place_in_bounded_micro_batches(spark, tmp_path):
    for file_index in range(3):
        table = make_arrow_table(
            GLUCOSE.batches_name,
            [{"reading_id": key, "batch_no": 1} for key in (file_index, 9)],
        )
        pq.write_to_dataset(table, tmp_path / f"{GLUCOSE.batches_name}.parquet")
    output = tmp_path / "warehouse"
    streams = StreamedExtracts(spark, str(tmp_path), max_bytes=1)
    assert (
        jobs.stream_deduplicate_readings(
            spark, str(tmp_path), str(output), streams
        ).count()
        == 4
    )
    assert len(list(output.glob("streams/*/commits/[0-9]*"))) == 3
    assert not list(output.glob("streams/**/*.parquet"))


def test_late_reading_merges_two_sessions(spark, landing):
    warehouse = Warehouse(spark)

    def ingest_and_get_sessions(*minutes):
        values = {"checkup_id": 1, "systolic_pressure": 120, "diastolic_pressure": 80}
        landing.deliver(
            PRESSURE.name,
            *(
                {**values, "measurement_time": NOON + timedelta(minutes=m)}
                for m in minutes
            ),
        )
        run_available_now(
            sessions.build_session_writer(landing[PRESSURE.name], warehouse)
        )
        return [
            ((row.session_start - NOON) / timedelta(minutes=1), row.reading_count)
            for row in sorted(sessions.session_means(warehouse).collect())
        ]

    assert ingest_and_get_sessions(0, 60, 200) == [(0, 1), (60, 1), (200, 1)]
    assert ingest_and_get_sessions(30) == [(0, 3), (200, 1)]
    assert ingest_and_get_sessions(-30, 200) == [(-30, 4), (200, 2)]


def test_unmatched_row_is_retracted_regardless_of_arrival_order(spark, landing):
    warehouse = Warehouse(spark)

    def ingest_and_get_matches(checkup_id, lipid_checkup_id):
        landing.deliver(CHECKUPS.name, {"checkup_id": checkup_id, "checkup_date": NOON})
        landing.deliver(
            LIPIDS.name,
            {
                "reading_id": lipid_checkup_id * 10,
                "checkup_id": lipid_checkup_id,
                "created_at": NOON,
            },
        )
        run_available_now(
            matching.build_match_writer(
                landing[CHECKUPS.name], landing[LIPIDS.name], warehouse
            )
        )
        return sorted(
            matching.get_match_table(warehouse)
            .read()
            .select("checkup_id", "reading_id")
            .collect()
        )

    assert ingest_and_get_matches(checkup_id=1, lipid_checkup_id=2) == [(1, None)]
    assert ingest_and_get_matches(checkup_id=2, lipid_checkup_id=1) == [
        (1, 10),
        (2, 20),
    ]


# Output name -> (job builder taking streams, static tables and a warehouse, output reader).
JOBS = {
    "distinct_glucose_deliveries": (
        lambda streams, raw, warehouse: ingest.build_deduplication_writer(
            GLUCOSE, streams[f"{GLUCOSE.name}_batches"], warehouse
        ),
        lambda warehouse: ingest.get_delivery_log(GLUCOSE, warehouse).read(),
    ),
    "critical_alerts": (
        lambda streams, raw, warehouse: alerts.build_alert_writer(
            streams, raw[CHECKUPS.name], warehouse
        ),
        lambda warehouse: alerts.get_alert_table(warehouse).read(),
    ),
    "glucose_windows": (
        lambda streams, raw, warehouse: windows.build_window_writer(
            streams[GLUCOSE.name], warehouse
        ),
        lambda warehouse: windows.get_window_table(warehouse).read(),
    ),
    "pressure_sessions": (
        lambda streams, raw, warehouse: sessions.build_session_writer(
            streams[PRESSURE.name], warehouse
        ),
        sessions.session_means,
    ),
    "checkup_lipid_matches": (
        lambda streams, raw, warehouse: matching.build_match_writer(
            streams[CHECKUPS.name], streams[LIPIDS.name], warehouse
        ),
        lambda warehouse: matching.get_match_table(warehouse).read(),
    ),
    "risk_scores": (scores.score_stream, scores.current_scores),
}
