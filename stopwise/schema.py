"""Schemas for the raw feed tables, the typed tables and the request log."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# IDs are not unique across feeds, so every key includes the feed.
FEED_COL = "source_category"
BATCH_KEY = [FEED_COL, "batch_id"]
LINE_KEY = [FEED_COL, "route_id"]
SERVICE_KEY = [FEED_COL, "service_id"]
SHAPE_KEY = [FEED_COL, "shape_id"]
STATION_KEY = [FEED_COL, "stop_id"]
TRIP_KEY = [FEED_COL, "trip_id"]

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

LINEAGE_SCHEMA = "_category string, _batch_id string, _loaded_at timestamp"
DOWNLOAD_SCHEMA = "path string, landed_at timestamp, content binary"
REQUEST_SCHEMA = (
    "request_id bigint, category string, stop_id string, as_of timestamp, "
    "row_limit int, viewer_id bigint, logged_at timestamp"
)
JOURNEY_REQUEST_SCHEMA = (
    "request_id bigint, from_category string, from_stop_id string, to_category string, to_stop_id string, "
    "depart_at timestamp"
)

# Target Spark type for each field kind.
KIND_TYPES = {
    "text": "string",
    "int": "int",
    "number": "double",
    "flag": "boolean",
    "date": "date",
    "clock": "int",
}

# Feed tables by name, such as "stops" or "stop_times".
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A typed column: its name, its raw source column (if named differently) and how it is parsed."""

    name: str
    raw: str | None = None
    kind: str = "text"

    @property
    def source(self) -> str:
        return self.raw or self.name


@dataclass(frozen=True)
class FeedTable:
    """Schema of one feed file: its raw string columns, its natural key and the typed table derived from it."""

    columns: tuple[str, ...]
    key: tuple[str, ...]
    typed_name: str
    fields: tuple[Field, ...]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def raw_schema(self) -> str:
        return f"{self.text_schema}, {LINEAGE_SCHEMA}"

    @property
    def typed_schema(self) -> str:
        return ", ".join(
            [
                f"{FEED_COL} string",
                *(f"{field.name} {KIND_TYPES[field.kind]}" for field in self.fields),
            ]
        )

    @property
    def kinds(self) -> dict[str, str]:
        """The field kind of each raw column that requires format validation."""
        return {
            field.source: field.kind for field in self.fields if field.kind != "text"
        }


# The eight GTFS files of a feed, with their source columns and typed column mappings.
TABLES = {
    "agency": FeedTable(
        columns=(
            "agency_id",
            "agency_name",
            "agency_url",
            "agency_timezone",
            "agency_phone",
            "agency_lang",
        ),
        key=("agency_id",),
        typed_name="dim_agency",
        fields=(
            Field("agency_id"),
            Field("agency_name"),
            Field("agency_url"),
            Field("agency_timezone"),
            Field("agency_phone"),
            Field("agency_lang"),
        ),
    ),
    "routes": FeedTable(
        columns=(
            "route_id",
            "agency_id",
            "route_short_name",
            "route_long_name",
            "route_desc",
            "route_type",
            "route_color",
            "route_text_color",
            "category",
            "status",
        ),
        key=("route_id",),
        typed_name="dim_routes",
        fields=(
            Field("route_id"),
            Field("agency_id"),
            Field("short_name", "route_short_name"),
            Field("long_name", "route_long_name"),
            Field("description", "route_desc"),
            Field("route_type", kind="int"),
            Field("color", "route_color"),
            Field("text_color", "route_text_color"),
            Field("mode", "category"),
            Field("status"),
        ),
    ),
    "stops": FeedTable(
        columns=(
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            "category",
            "route_id",
            "geometry",
            "isoku",
            "status",
            "search",
        ),
        key=("stop_id", "route_id"),
        typed_name="dim_stops",
        fields=(
            Field("stop_id"),
            Field("name", "stop_name"),
            Field("lat", "stop_lat", "number"),
            Field("lon", "stop_lon", "number"),
            Field("mode", "category"),
            Field("primary_route_id", "route_id"),
            Field("wheelchair_accessible", "isoku", "flag"),
            Field("status"),
        ),
    ),
    "trips": FeedTable(
        columns=(
            "route_id",
            "service_id",
            "trip_id",
            "trip_headsign",
            "direction_id",
            "shape_id",
        ),
        key=("trip_id",),
        typed_name="dim_trips",
        fields=(
            Field("trip_id"),
            Field("route_id"),
            Field("service_id"),
            Field("headsign", "trip_headsign"),
            Field("direction_id", kind="int"),
            Field("shape_id"),
        ),
    ),
    "stop_times": FeedTable(
        columns=(
            "route_id",
            "direction_id",
            "trip_id",
            "arrival_time",
            "departure_time",
            "stop_id",
            "stop_sequence",
        ),
        key=("trip_id", "stop_sequence"),
        typed_name="fact_stop_times",
        fields=(
            Field("trip_id"),
            Field("route_id"),
            Field("direction_id", kind="int"),
            Field("stop_id"),
            Field("stop_sequence", kind="int"),
            Field("arrival_time"),
            Field("departure_time"),
            Field("arrival_seconds", "arrival_time", "clock"),
            Field("departure_seconds", "departure_time", "clock"),
        ),
    ),
    "calendar": FeedTable(
        columns=("service_id", *WEEKDAYS, "start_date", "end_date"),
        key=("service_id",),
        typed_name="dim_calendar",
        fields=(
            Field("service_id"),
            *(Field(weekday, kind="flag") for weekday in WEEKDAYS),
            Field("start_date", kind="date"),
            Field("end_date", kind="date"),
        ),
    ),
    "frequencies": FeedTable(
        columns=("trip_id", "start_time", "end_time", "headway_secs"),
        key=("trip_id", "start_time"),
        typed_name="fact_frequencies",
        fields=(
            Field("trip_id"),
            Field("start_time"),
            Field("end_time"),
            Field("headway_secs", kind="int"),
            Field("start_seconds", "start_time", "clock"),
            Field("end_seconds", "end_time", "clock"),
        ),
    ),
    "shapes": FeedTable(
        columns=("shape_id", "shape_pt_lon", "shape_pt_lat", "shape_pt_sequence"),
        key=("shape_id", "shape_pt_sequence"),
        typed_name="dim_shapes",
        fields=(
            Field("shape_id"),
            Field("pt_sequence", "shape_pt_sequence", "int"),
            Field("lat", "shape_pt_lat", "number"),
            Field("lon", "shape_pt_lon", "number"),
        ),
    ),
}
