"""Tests for reading extracts and text dumps, and for resolving the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    collect_multiset,
    create_df,
    collect_tuples,
    write_extract,
)
from wardmart.model.declarations import Field, Table
from wardmart.plans.deliveries import CAST_FAILURES, ingest_patient_dump
from wardmart.sources.extracts import Extract, ExtractError
from wardmart.sources.schemas import SOURCE_COLUMNS
from wardmart.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchDir,
    get_checkpoint_folder,
)
from wardmart.sources.text_dump import read_text_dump, write_text_dump
from wardmart.warehouse.loads import full_load


def test_extract_validation_reports_all_schema_errors(spark, tmp_path):
    invalid_schema = SOURCE_COLUMNS["billing"] | {"claim_amount": "string"}
    del invalid_schema["claim_status"]
    pq.write_table(create_arrow_table(invalid_schema, []), tmp_path / "billing.parquet")
    with pytest.raises(ExtractError) as exc_info:
        Extract(spark, str(tmp_path)).validated("billing", "patients")
    assert "billing.claim_amount is string, expected decimal(12,2)" in str(
        exc_info.value
    )
    assert "billing.claim_status is missing" in str(exc_info.value)
    assert "table patients is missing" in str(exc_info.value)


@pytest.mark.parametrize("flawed_file", ["a.parquet", "z.parquet"])
def test_schema_error_in_any_file_fails_load(spark, warehouse, tmp_path, flawed_file):
    write_extract(tmp_path, {}, files=3)
    columns = {
        name: dtype
        for name, dtype in SOURCE_COLUMNS["billing"].items()
        if name != "allowed_amount"
    }
    pq.write_table(
        create_arrow_table(columns, [{"billing_id": 1}]),
        tmp_path / "billing.parquet" / flawed_file,
    )
    with pytest.raises(
        ExtractError, match=f"billing.allowed_amount is missing.*/{flawed_file}$"
    ):
        full_load(warehouse, Extract(spark, str(tmp_path)))


def test_reads_table_from_multiple_files_or_empty_directory(spark, tmp_path):
    write_extract(
        tmp_path / "many", {"billing": [{"billing_id": n} for n in range(5)]}, files=3
    )
    (tmp_path / "none" / "billing.parquet").mkdir(parents=True)
    for folder, expected_count in (("many", 5), ("none", 0)):
        assert (
            Extract(spark, str(tmp_path / folder))
            .validated("billing")["billing"]
            .count()
            == expected_count
        )


def test_text_dump_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "NULL",
        '"',
        '""',
        'a\\"',
    ]
    texts += ["a,b", "\x00", "﻿x", "#x", "\t", " ", "😀", "x" * 100_000]
    rows = [(value, 2**63 - 1 - index, value) for index, value in enumerate(texts)]
    table = Table(
        "t", (Field("a", "string"), Field("id", "bigint"), Field("b", "varchar(3)"))
    )
    write_text_dump(
        create_df(spark, "a string, id bigint, b string", rows), str(tmp_path / "dump")
    )
    dump = read_text_dump(spark, str(tmp_path / "dump"), table)
    assert collect_multiset(dump.conformed()) == collect_multiset(rows)
    assert dump.cast_failures().isEmpty()


@pytest.mark.parametrize("name", ["encounters", "billing", "patients"])
def test_text_dump_round_trip_preserves_source_tables(
    spark, awkward_dir, tmp_path, name
):
    source_df = Extract(spark, awkward_dir)[name]
    table = Table(
        name, tuple(Field(*column) for column in SOURCE_COLUMNS[name].items())
    )
    write_text_dump(source_df, str(tmp_path / "dump"))
    assert collect_multiset(
        read_text_dump(spark, str(tmp_path / "dump"), table).conformed()
    ) == collect_multiset(source_df)


def test_text_dump_accepts_crlf_and_rejects_malformed_records(spark, tmp_path):
    table = Table("t", (Field("id", "bigint"), Field("note", "string")))
    (tmp_path / "windows.csv").write_bytes(b'id,note\r\n1,"a\r\nb"\r\n2,\r\n')
    df = read_text_dump(spark, str(tmp_path / "windows.csv"), table).conformed()
    assert collect_tuples(df) == [(1, "a\r\nb"), (2, None)]
    # Deliberately malformed: the record has an extra field.
    (tmp_path / "broken.csv").write_text("id,note\n1,a,b\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_text_dump(spark, str(tmp_path / "broken.csv"), table).conformed().collect()


def test_patient_dump_applies_defaults_and_reports_cast_failures(warehouse, tmp_path):
    # Synthetic patients; the second patient's birth date is deliberately invalid.
    (tmp_path / "patients.csv").write_text(
        "patient_id,change_id,mrn,first_name,last_name,date_of_birth,gender,effective_date\n"
        '1,10,R1,"",,1980-05-06,f,2020-01-01\n'
        '1,10,R1,"",,1980-05-06,f,2020-01-01\n'
        "2,11,R2,Al,Bee,1980-02-30,M,2020-01-01\n"
    )
    [version] = collect_tuples(
        ingest_patient_dump(warehouse, str(tmp_path / "patients.csv"))
    )
    assert version[:7] == (10, 1, "R1", "", None, date(1980, 5, 6), "f")
    assert version[7:] == (date(2020, 1, 1), date(9999, 12, 31), True, False)
    failures_df = warehouse.snapshot().read(
        CAST_FAILURES, "column_name", "value", "source_row.mrn"
    )
    assert collect_tuples(failures_df) == [("date_of_birth", "1980-02-30", "R2")]


def test_scratch_dir_uses_configured_path_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "theirs").mkdir()
    with ScratchDir(session) as scratch:
        [staged_file] = scratch.stage(session.range(3, numPartitions=1)).inputFiles()
        assert staged_file.startswith(tmp_path.as_uri())
    assert [path.name for path in Path(tmp_path).iterdir()] == ["theirs"]


def test_checkpoint_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
