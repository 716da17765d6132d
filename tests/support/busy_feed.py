"""Synthetic test feed that extends the small feed with many more stop times."""

from collections.abc import Sequence
from pathlib import Path

from tests.support import small_feed
from tests.support.folders import csv_to_history, write_data_folder

STOP_TIMES = 6000


def write_busy_folder(folder: Path, requests: Sequence[tuple] = ()) -> str:
    """Write a data folder in which three trips loop through the three stations."""
    header = small_feed.FILES["stop_times.txt"].splitlines()[0]
    stop_times = [
        f"A,0,T{trip},6:{sequence // 60:02}:{sequence % 60:02},,S{sequence % 3 + 1},{sequence}"
        for trip in (1, 2, 3)
        for sequence in range(STOP_TIMES // 3)
    ]
    files = {**small_feed.FILES, "stop_times.txt": "\n".join([header, *stop_times])}
    return write_data_folder(
        folder, csv_to_history(files, "demo", "20240101T000000Z"), requests
    )
