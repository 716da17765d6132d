"""Tests for feeds delivered as directories. The edge-case and corrupt files are synthetic."""

import csv
import io
import random
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from stopwise.sources import members
from stopwise.sources.deliveries import stage_deliveries
from stopwise.sources.landing import list_deliveries

BATCH_ID = "20240101T000000Z"
COLUMNS = ["trip_id", "start_time", "end_time", "headway_secs"]
HEADER = ",".join(COLUMNS)


def random_file(seed: int, alphabet: str) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    header = rng.sample(COLUMNS + ["extra"] * (seed % 2), len(COLUMNS) + seed % 2)
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in header]
        for _ in range(400)
    ]
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if seed % 3 else csv.QUOTE_MINIMAL
    ).writerows([header, *records])
    return buffer.getvalue()


PLAIN_CSV_CASES = {
    **{
        f"random {seed}": random_file(seed, 'a0 \t,""\\#\ufeff\u2028\x1c青')
        for seed in range(4)
    },
    "mark+blank lines": f'\ufeff\r\n{HEADER.upper()}\n\nT1,,"", 7 \r\n\r\n,,,\rT2,a,b,c',
    "a [header] twice*": f"{HEADER}\n{HEADER}\n",
    "_header only é": HEADER,
}
STREAMED_CSV_CASES = {
    "line breaks": random_file(4, 'a,"\r\n'),
    "stray quote": f'{HEADER}\nT1,5" gauge,"a"b,c\n',
    "zero byte": f"{HEADER}\n\0T1,a,b,c\n",
    "few fields": f"{HEADER}\nT1,a,b\n",
    "spaces only": f"{HEADER}\n \n",
    "open quote": f'{HEADER}\nT1,a,b,"c\n',
    "bad start": b"\xff",
    "bad end": (HEADER + "\nT1,a,b,c" * 5000).encode() + b"\xe9",
    "empty": "",
}
MISSING_COLUMN_CASES = {"narrow": "headway_secs,trip_id\n600,T1\n"}


def write_landing_files(root, contents: dict[str, str | bytes]) -> str:
    for feed, content in contents.items():
        folder = root / feed / BATCH_ID
        folder.mkdir(parents=True)
        (folder / "frequencies.txt").write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def assert_matches_stream_reader(staged, root, feeds, allow_missing=False):
    expected_statuses, expected_rows = {}, Counter()
    for feed in feeds:
        reader = members.DeliveryReader(f"{root}/{feed}/{BATCH_ID}", allow_missing)
        for _, columns in reader.columns():
            expected_rows.update(
                (*fields, feed, BATCH_ID)
                for fields in zip(*(column.to_pylist() for column in columns))
            )
        expected_statuses[feed] = reader.verdict()
    assert {
        row.source_category: (row.status, row.records)
        for row in staged.verdicts().collect()
    } == expected_statuses
    assert Counter(map(tuple, staged.table("frequencies").collect())) == expected_rows


def test_spark_reads_plain_csv_and_all_results_match_stream_reader(spark, tmp_path):
    contents = PLAIN_CSV_CASES | STREAMED_CSV_CASES | MISSING_COLUMN_CASES
    staged = stage_deliveries(
        list_deliveries(spark, write_landing_files(tmp_path, contents), unpacked=True)
    )
    assert {row.source_category for row in staged.plain.files.collect()} == set(
        PLAIN_CSV_CASES
    )
    assert_matches_stream_reader(staged, tmp_path, contents)


def test_missing_columns_are_null_when_allowed(spark, tmp_path):
    contents = MISSING_COLUMN_CASES | {"one column": "trip_id\n \nT1\n", "empty": ""}
    deliveries = list_deliveries(
        spark, write_landing_files(tmp_path, contents), unpacked=True
    )
    assert stage_deliveries(deliveries).plain is None
    assert_matches_stream_reader(
        stage_deliveries(deliveries, allow_missing=True),
        tmp_path,
        contents,
        allow_missing=True,
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    contents = {
        "large": HEADER
        + "".join(f'\r\nT{number},"a,""b",,{number}' for number in range(8000))
    }
    staged = stage_deliveries(
        list_deliveries(spark, write_landing_files(tmp_path, contents), unpacked=True)
    )
    (scan_df,) = staged.plain.scans("frequencies")
    assert scan_df.select(spark_partition_id()).distinct().count() > 5
    assert_matches_stream_reader(staged, tmp_path, contents)


def test_spark_scans_only_large_folders_when_there_are_many(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stopwise.sources.deliveries._BYTES_PER_TASK", 5000)
    contents = {f"small {number}": f"{HEADER}\nT{number},a,b,c" for number in range(40)}
    contents["large"] = HEADER + "\nT1,a,b,c" * 1000
    staged = stage_deliveries(
        list_deliveries(spark, write_landing_files(tmp_path, contents), unpacked=True)
    )
    assert staged.plain.locations == {
        ("frequencies", 4): [f"{tmp_path}/large/{BATCH_ID}/frequencies.txt"]
    }
    assert_matches_stream_reader(staged, tmp_path, contents)
