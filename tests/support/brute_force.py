"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime

import numpy as np

from stopwise.schema import TABLES
from tests.support.folders import read_rows


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def metres(a: dict, b: dict) -> float:
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"])
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def pieces(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of `nodes`, ignoring edges to other nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if (
            a in component_by_node
            and b in component_by_node
            and component_by_node[a] is not component_by_node[b]
        ):
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def cuts(edges: list[tuple]) -> dict[Hashable, list[int]]:
    """Map each articulation point to the sizes of the components created by removing it."""
    sizes_after_removal = {
        node: [len(subcomponent) for subcomponent in pieces(component - {node}, edges)]
        for component in pieces({node for edge in edges for node in edge}, edges)
        for node in component
    }
    return {
        node: sizes for node, sizes in sizes_after_removal.items() if len(sizes) > 1
    }


def relax_edges(initial_labels: dict, edges: list[tuple], traverse: Callable) -> dict:
    """Find minimum labels by relaxing every edge (src, dst, ...) until convergence. `traverse` may return None."""
    best_labels, changed = dict(initial_labels), True
    while changed:
        changed = False
        for src, dst, *edge_attrs in edges:
            label = (
                traverse(best_labels[src], *edge_attrs) if src in best_labels else None
            )
            if label is not None and (
                dst not in best_labels or label < best_labels[dst]
            ):
                best_labels[dst], changed = label, True
    return best_labels


def page_ranks(nodes: list, edges: set[tuple]) -> dict:
    """Compute PageRank by solving its linear system directly."""
    transitions = np.array([[(a, b) in edges for b in nodes] for a in nodes], float)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist()))


def segment_distance(point: tuple, start: tuple, end: tuple) -> float:
    (x, y), (dx, dy) = np.subtract(point, start), np.subtract(end, start)
    fraction = (
        min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(x - fraction * dx, y - fraction * dy)


def douglas_peucker_count(points: list[tuple], tolerance: float) -> int:
    distances = [segment_distance(point, points[0], points[-1]) for point in points]
    if max(distances) <= tolerance:
        return min(len(points), 2)
    split = distances.index(max(distances))
    return (
        douglas_peucker_count(points[: split + 1], tolerance)
        + douglas_peucker_count(points[split:], tolerance)
        - 1
    )


def _unpack(content: bytes) -> tuple[str, dict[str, list[list]] | None]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        raw = {
            table: archive.read(f"{table}.txt")
            for table in TABLES
            if f"{table}.txt" in archive.namelist()
        }
        texts = {
            table: io.StringIO(data.decode("utf-8-sig"), newline="")
            for table, data in raw.items()
        }
        parsed = {
            table: filter(None, csv.reader(text, strict=True))
            for table, text in texts.items()
        }
        headers = {
            table: [name.lower() for name in next(records, [])]
            for table, records in parsed.items()
        }
        if any(
            column not in header
            for table, header in headers.items()
            for column in TABLES[table].columns
        ):
            return "missing_column", None
        row_dicts = {
            table: [
                dict(zip(header[::-1], row[::-1], strict=True)) for row in parsed[table]
            ]
            for table, header in headers.items()
        }
    except (zipfile.BadZipFile, zlib.error):
        return "bad_zip", None
    except UnicodeDecodeError:
        return "bad_encoding", None
    except (csv.Error, ValueError):
        return "bad_record", None
    return "ok", {
        table: [[row[name] or None for name in TABLES[table].columns] for row in rows]
        for table, rows in row_dicts.items()
    }


def unpacked_archives(
    data_dir: str,
) -> dict[tuple[str, str], tuple[str, dict[str, list[list]] | None]]:
    """Return the status and records of each archive in a data folder, keyed by feed and batch ID."""
    return {
        path_match.groups(): _unpack(content)
        for path, _, content in read_rows(f"{data_dir}/feed_archives.parquet")
        if (
            path_match := re.fullmatch(r"gtfs_static/([^/]+)/(\d{8}T\d{6}Z)\.zip", path)
        )
    }


def history_after_load(data_dir: str, adopt: bool) -> dict[str, list[tuple]]:
    """Return the raw rows after loading a folder's archives onto its history (if `adopt`) or an empty warehouse."""
    history = {
        table: read_rows(f"{data_dir}/gtfs_{table}.parquet") if adopt else []
        for table in TABLES
    }
    loaded_batches = {
        (table, row[-3:-1]) for table, rows in history.items() for row in rows
    }
    for batch, (_, tables) in unpacked_archives(data_dir).items():
        for table, records in (tables or {}).items():
            if (table, batch) not in loaded_batches:
                history[table] += [
                    (*record, *batch, datetime.now(UTC)) for record in records
                ]
    return history
