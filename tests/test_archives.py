"""Tests for landing, validating and reading feed archives. The corrupt files are synthetic test data."""

import csv
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.plans.quality.export import clean_feed_export
from stopwise.plans.warehouse.ingest import (
    archive_landing,
    archive_validation,
    feed_ingest,
    ingest_folders,
    validate_downloads,
)
from stopwise.plans.warehouse.refresh import Warehouse
from stopwise.schema import TABLES
from stopwise.sources import members
from stopwise.sources.landing import unpack_archives
from stopwise.sources.tables import read_downloads
from tests.support import small_feed
from tests.support.brute_force import unpacked_archives
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.folders import (
    csv_to_history,
    read_rows,
    write_data_folder,
    zip_files,
)

HEADER = "trip_id,start_time,end_time,headway_secs\n"


def bands(content):
    return zip_files({"frequencies.txt": content})


@pytest.mark.parametrize(
    ("content", "status"),
    [
        pytest.param(b"", "bad_zip", id="empty file"),
        pytest.param(bands(HEADER)[:-9], "bad_zip", id="cut file"),
        pytest.param(
            zip_files({"frequencies.txt": b"\xff garbled"}, zipfile.ZIP_STORED).replace(
                b"garbled", b"GARBLED"
            ),
            "bad_zip",
            id="a wrong checksum comes before a wrong encoding",
        ),
        pytest.param(
            bands(b"trip_id\n\xe9\n"),
            "bad_encoding",
            id="a wrong encoding comes before a missing column",
        ),
        pytest.param(
            bands("trip_id\nT1,x\n"),
            "missing_column",
            id="a missing column comes before a bad record",
        ),
        pytest.param(bands(""), "missing_column", id="no header"),
        pytest.param(bands(HEADER + "T1,a,b\n"), "bad_record", id="too few fields"),
        pytest.param(
            bands(HEADER + "T1,a,b,c,d\n"), "bad_record", id="too many fields"
        ),
        pytest.param(
            bands(HEADER + 'T1,a,b,"c\n'), "bad_record", id="a quote that never closes"
        ),
        pytest.param(
            bands(HEADER.replace("\n", ',"extra\n')),
            "bad_record",
            id="the same in the header",
        ),
        pytest.param(bands(HEADER + 'T1,a,b,"c"'), "ok", id="no line end"),
        pytest.param(
            bands(f"\ufeff\r\n{HEADER.upper()}\n\n"),
            "ok",
            id="mark, blank lines and capitals",
        ),
        pytest.param(
            zip_files({"__MACOSX/stops.txt": b"\xff", "Stops.txt": "", "a/": ""}),
            "ok",
            id="other members",
        ),
    ],
)
def test_reader_reports_validation_status(content, status):
    assert members.DeliveryReader(content).verdict()[0] == status


FIELDS = st.text(alphabet='a0 ,"\\\r\n青', max_size=5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(FIELDS, min_size=5, max_size=5), max_size=5),
    st.permutations(range(5)),
)
def test_fields_round_trip_in_any_column_order(records, column_order):
    buffer = io.StringIO(newline="")
    header = [*TABLES["frequencies"].columns, "extra"]
    csv.writer(buffer).writerows(
        [record[i] for i in column_order] for record in [header, *records]
    )
    reader = members.DeliveryReader(bands(buffer.getvalue()))
    expected = [[field or None for field in record[:4]] for record in records]
    assert [
        [field.as_py() for field in row]
        for _, columns in reader.columns()
        for row in zip(*columns)
    ] == expected
    assert reader.verdict() == ("ok", {"frequencies": len(records)})


def test_storage_failure_raises_instead_of_rejecting_archive(tmp_path):
    with pytest.raises(members.StorageError):
        members.DeliveryReader(f"{tmp_path}/vanished.zip").verdict()


def test_landing_keeps_archives_immutable_and_prevents_path_traversal(spark, tmp_path):
    older = zip_files(small_feed.FILES)
    newer = b"not a zip"
    downloads = {
        "gtfs_static/demo/20240102T000000Z.zip": newer,
        "gtfs_static/../20240101T000000Z.zip": older,
    }
    archive_landing(
        spark,
        write_data_folder(tmp_path / "first", downloads=downloads),
        f"{tmp_path}/out",
    )
    downloads = {
        "gtfs_static/demo/20240102T000000Z.zip": b"other",
        "gtfs_static/demo/20240101T000000Z.zip": older,
    }
    archive_landing(
        spark,
        write_data_folder(tmp_path / "second", downloads=downloads),
        f"{tmp_path}/out",
    )
    landing_dir = tmp_path / "out/landing"
    assert {
        str(path.relative_to(landing_dir)): path.read_bytes()
        for path in landing_dir.parent.rglob("*.zip")
    } == {
        "demo/20240101T000000Z.zip": older,
        "demo/20240102T000000Z.zip": newer,
        "demo/latest.zip": newer,
        "%2E./20240101T000000Z.zip": older,
        "%2E./latest.zip": older,
    }


def test_archive_validation_matches_reference(spark, data_dir):
    assert collect_sorted_tuples(archive_validation(spark, data_dir)) == sorted(
        (
            (
                *batch,
                status,
                sorted(TABLES.keys() - tables.keys()),
                sum(map(len, tables.values())),
            )
            if status == "ok"
            else (*batch, status, None, None)
        )
        for batch, (status, tables) in unpacked_archives(data_dir).items()
    )


def test_ingest_loads_valid_archives_and_records_rejections(spark, data_dir, tmp_path):
    archives = unpacked_archives(data_dir)
    expected = [
        {
            "source_category": feed,
            "batch_id": batch_id,
            "table_name": table,
            "fields": fields,
        }
        for (feed, batch_id), (_, tables) in archives.items()
        for table, records in (tables or {}).items()
        for fields in records
    ]
    assert_same_rows(feed_ingest(spark, data_dir, str(tmp_path)), expected)
    rejected_df = Warehouse(spark, f"{tmp_path}/warehouse").bronze.rejected()
    assert collect_sorted_tuples(
        rejected_df, "source_category", "batch_id", "status"
    ) == sorted(
        (*batch, status) for batch, (status, _) in archives.items() if status != "ok"
    )


def test_folder_ingest_matches_archive_contents(spark, data_dir, tmp_path):
    unpack_archives(
        validate_downloads(read_downloads(spark, data_dir)).filter("status = 'ok'"),
        f"{tmp_path}/folders",
    )
    archives = unpacked_archives(data_dir)
    for table, df in ingest_folders(
        spark, f"{tmp_path}/folders", f"{tmp_path}/out"
    ).items():
        expected = [
            dict(zip(df.columns, [*batch, *fields]))
            for batch, (_, tables) in archives.items()
            for fields in (tables or {}).get(table, [])
        ]
        assert_same_rows(df, expected)


def test_export_writes_valid_archive_and_reasons_for_dropped_rows(spark, tmp_path):
    extra_stop_times = [
        "T1,6:00:00,6:00:20,S1,1",
        "T1,7:00:00,,S1, 01",
        "T1,noon,,S1,3",
        "T1,,,S9,4",
        ",,,S1,5",
    ]
    files = small_feed.feed_with_replacement("calendar.txt", "OLD,", "NEW,")
    files["stop_times.txt"] += "".join(
        f"A,0,{stop_time}\n" for stop_time in extra_stop_times
    )
    history = csv_to_history(files, "demo", "20240101T000000Z")
    history["agency"] = [
        (
            "AG",
            'Line\r\nbreak, "quoted"',
            "",
            " ",
            None,
            "青",
            *history.pop("shapes")[0][-3:],
        )
    ]
    export_df = clean_feed_export(
        spark, write_data_folder(tmp_path, history), f"{tmp_path}/out"
    )

    agency = ["AG", 'Line\r\nbreak, "quoted"', None, " ", None, "青"]
    assert collect_sorted_tuples(
        export_df.filter("table_name = 'agency'"), "fields"
    ) == [(agency,)]
    counts = {
        "agency": 1,
        "routes": 3,
        "stops": 4,
        "trips": 4,
        "stop_times": 6,
        "calendar": 3,
        "frequencies": 4,
    }
    reader = members.DeliveryReader(f"{tmp_path}/out/export/demo/20240101T000000Z.zip")
    assert reader.verdict() == ("ok", counts | {"shapes": 0})
    reasons = [
        "malformed",
        "null_key",
        "repeated_key",
        "repeated_key",
        "unknown_stop_id",
        "unknown_trip_id",
    ]
    assert sorted(
        (table, *rest)
        for _, table, _, *rest in read_rows(tmp_path / "out/dropped_rows")
    ) == [
        ("frequencies", "unknown_trip_id", 1),
        *(("stop_times", reason, 1) for reason in reasons),
        ("trips", "unknown_service_id", 1),
    ]
