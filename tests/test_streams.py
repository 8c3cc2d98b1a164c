"""Tests that streaming results match batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.awkward_extract import generate_edge_case_tables
from tests.support import (
    append_source_file,
    parse_timestamp,
    collect_multiset,
    write_extract,
)
from wardmart.model.declarations import Table
from wardmart.sources.extracts import Extract
from wardmart.streaming.readmissions import READMISSIONS, stream_encounters


def simulate_file_arrivals(spark, folder: Path, table: str):
    """Write a table's rows in two rounds of two files, yielding a new streaming DataFrame after each round."""
    tables = generate_edge_case_tables(seed=2)
    chunks = [tables[table][offset::4] for offset in range(4)]
    write_extract(folder, tables | {table: chunks[0]})
    for new_chunks in (chunks[1:2], chunks[2:]):
        for rows in new_chunks:
            append_source_file(folder, table, rows)
        yield Extract(spark, str(folder)).stream(table, files_per_batch=1)


def test_micro_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, warehouse, tmp_path
):
    def ingest_stays(*days: str):
        base_stay = {"patient_id": 1, "encounter_type": "Inpatient"}
        stay_dates = [
            {
                "encounter_date": parse_timestamp(day),
                "discharge_date": parse_timestamp(day),
            }
            for day in days
        ]
        stays = [
            base_stay | dates | {"encounter_id": dates["encounter_date"].toordinal()}
            for dates in stay_dates
        ]
        append_source_file(tmp_path, "encounters", stays)
        stream_encounters(
            warehouse, Extract(spark, str(tmp_path)).stream("encounters")
        ).awaitTermination()
        return warehouse.snapshot().read(READMISSIONS)

    initial_files = set(
        ingest_stays(
            "2020-01-01", "2020-01-05", "2024-06-01", "2024-06-20"
        ).inputFiles()
    )
    # Deliberately corrupt this month's partition so that any read of it fails.
    for file in Path(warehouse.folder.path).glob(
        "etl_seen_stays/*/month_key=202001/*.parquet"
    ):
        file.write_bytes(b"x" * file.stat().st_size)
    updated_df = ingest_stays("2024-06-11")
    assert collect_multiset(updated_df, "days_to_readmit") == collect_multiset(
        [(4,), (10,), (9,)]
    )
    assert initial_files < set(updated_df.inputFiles())
