"""Batch lookup of departure boards: a forward as-of join that keeps the next k rows.

Requests are never joined to the schedule individually. Those with the same station and service pattern are unioned
with the matching departures into a timeline. The departures are numbered and paginated, and each request reads the
pages it needs. Only requests and series are shuffled: individual departures and finished boards, which are
many times larger, stay in the task that generates them. Requests for a hot station are salted into buckets (`lot`),
each with its own timeline. Requests for very long boards also get separate timelines.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    desc_nulls_first,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from stopwise import defaults
from stopwise.functions.clock import DAY, local_date, local_second_of_day
from stopwise.functions.keys import nulls_last
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.candidates import (
    DISPLAY_COLUMNS,
    TIE_BREAK_COLUMNS,
    BoardSchedule,
    time_fields,
    expand_upcoming_departures,
)
from stopwise.plans.schedule.bands import SERIES_COLS, shift_series
from stopwise.plans.schedule.services import PERIOD_COLS, covers_date
from stopwise.schema import FEED_COL, STATION_KEY
from stopwise.workspace import materialize, compute_task_count

PAGE_DEPARTURES = 64

# Approximate maximum number of requests per timeline.
LOT_REQUESTS = 100_000

# Counts both departures and requests.
_ROWS_PER_TASK = 400_000

_FEED_DATE_KEYS = [FEED_COL, "local_date"]
_STATION_DAY_KEYS = [*STATION_KEY, "model_date", "reach"]

# The leading hash does not affect grouping; it lets sorts compare integers instead of keys with common prefixes.
_TIMELINE_KEYS = ["timeline", *_STATION_DAY_KEYS, "lot"]


def localize_requests(
    requests: DataFrame, zone: Column | str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Replace `as_of` with `local_date` and `now` (the local second of day), and `row_limit` with `length`."""
    derived_cols = {
        "local_date": local_date("as_of", zone),
        "now": local_second_of_day("as_of", zone),
        "length": coalesce("row_limit", lit(defaults.DEFAULT_BOARD_LIMIT)),
    }
    return requests.withColumns(derived_cols).drop("as_of", "row_limit")


def localize(
    requests: DataFrame, zone: Column | str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Deduplicate the requests, apply `localize_requests` and materialize the result."""
    return materialize(localize_requests(requests.distinct(), zone))


def _round_up_board_length(length: str) -> Column:
    """Round a board length up to a power of two, with a minimum of one page."""
    return expr(
        f"if({length} > {PAGE_DEPARTURES}, shiftleft(1L, length(bin({length} - 1))), {PAGE_DEPARTURES})"
    )


def _with_model_dates(
    periods: DataFrame, requests: DataFrame, days_back: int
) -> DataFrame:
    """Add the keys that group requests into timelines: `model_date` and `reach` (the rounded-up board length).

    Dates covered by the same service periods have the same timetable, so the earliest is used as their representative.
    """
    period_hashes = (
        bit_xor(xxhash64(lit(seed), *PERIOD_COLS, "days_back")) for seed in range(2)
    )
    model_dates = materialize(
        balanced_join(periods, requests.select(*_FEED_DATE_KEYS).distinct(), [FEED_COL])
        .withColumn("days_back", explode(sequence(lit(0), lit(days_back))))
        .filter(covers_date(date_sub("local_date", "days_back")))
        .groupBy(*_FEED_DATE_KEYS)
        .agg(struct(*period_hashes).alias("kind"))
        .select(
            *_FEED_DATE_KEYS,
            F.min("local_date")
            .over(Window.partitionBy(FEED_COL, "kind"))
            .alias("model_date"),
        )
    )
    grouping_cols = {
        "model_date": coalesce("model_date", "local_date"),
        "reach": _round_up_board_length("length"),
    }
    return balanced_join(requests, model_dates, _FEED_DATE_KEYS, "left").withColumns(
        grouping_cols
    )


def _materialize_with_total(rows: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(rows.observe(observation, F.sum(amount).alias("total")))
    return materialized, int(observation.get["total"] or 0)


def _aggregate_request_spans(keyed_requests: DataFrame) -> DataFrame:
    """Compute the request time range, maximum length, count and number of salt buckets (`lots`) per station-day key."""
    return keyed_requests.groupBy(*_STATION_DAY_KEYS).agg(
        F.min("now").alias("earliest"),
        F.max("now").alias("latest"),
        F.max("length").alias("longest"),
        count("*").alias("requests"),
        ceil(count("*") / LOT_REQUESTS).alias("lots"),
    )


def _join_spans_to_series(schedule: BoardSchedule, spans: DataFrame) -> DataFrame:
    """Join each request span to every series at its station.

    Each stop time is shuffled by trip once per year, with its station's spans for that year packed into a flat
    integer array, which is much smaller than a row or a struct per span.
    """
    span_fields = ["day_number", "earliest", "latest", "longest", "lots"]
    packed = flatten(collect_list(array(*span_fields).cast("array<int>"))).alias(
        "spans"
    )
    by_year = spans.withColumn("day_number", unix_date("model_date")).groupBy(
        *STATION_KEY, year("model_date")
    )
    return (
        schedule.series_at(
            balanced_join(
                schedule.visits,
                by_year.agg(packed).select(*STATION_KEY, "spans"),
                STATION_KEY,
            )
        )
        .withColumn(
            "span", explode(expr(f"sequence(0, size(spans) - 1, {len(span_fields)})"))
        )
        .withColumns(
            {
                name: get("spans", col("span") + offset)
                for offset, name in enumerate(span_fields)
            }
        )
        .withColumns(
            {name: col(name).cast("long") for name in ("earliest", "latest", "lots")}
        )
        .withColumns(
            {
                "model_date": date_from_unix_date("day_number"),
                "reach": _round_up_board_length("longest"),
            }
        )
    )


def _find_candidate_series(
    schedule: BoardSchedule, spans: DataFrame, days_back: int
) -> DataFrame:
    """Return the series with departures that could appear on a requested board."""
    valid_spans = (
        spans.filter("longest > 0")
        .drop("requests")
        .join(schedule.stations, STATION_KEY)
    )
    active_series = (
        _join_spans_to_series(schedule, valid_spans)
        .withColumn("days_back", explode(sequence(lit(0), lit(days_back))))
        .filter(covers_date(date_sub("model_date", "days_back")))
    )
    upcoming_series = shift_series(active_series, col("days_back") * -DAY).filter(
        "last_seconds >= earliest"
    )
    return upcoming_series.select(
        *valid_spans.columns, "days_back", *SERIES_COLS, *TIE_BREAK_COLUMNS, "copies"
    )


def _board_order(seconds: Column | str) -> list[Column | str]:
    """Return chronological sort keys. A request has a null `days_back` and sorts before departures at the same second."""
    return [seconds, desc_nulls_first("days_back"), *nulls_last(TIE_BREAK_COLUMNS)]


def _prune_trailing_series(series: DataFrame) -> DataFrame:
    """Prune the series that start at or after a station's last request: only the first `longest` can be on a board.

    Applies only when `longest` is at most one page, so the rank limit is a constant Spark can also apply before the shuffle.
    """
    is_trailing = expr(f"first_seconds >= latest AND longest <= {PAGE_DEPARTURES}")
    station_day_window = Window.partitionBy(*_STATION_DAY_KEYS).orderBy(
        *_board_order("first_seconds")
    )
    ranked = series.filter(is_trailing).withColumn(
        "rank", row_number().over(station_day_window)
    )
    return (
        ranked.filter(f"rank <= {PAGE_DEPARTURES} AND rank <= longest")
        .drop("rank")
        .union(series.filter(~is_trailing))
    )


def _build_timeline(
    schedule: BoardSchedule, requests: DataFrame, days_back: int
) -> DataFrame:
    """Interleave departures and `request` rows, adding the count of preceding departures (`gone`) and their `total`."""
    keyed_requests = _with_model_dates(schedule.periods, requests, days_back)
    spans, num_requests = _materialize_with_total(
        _aggregate_request_spans(keyed_requests), col("requests")
    )
    max_runs = "least((last_seconds - first_seconds) / headway_secs + 1, (latest - earliest) / headway_secs + longest)"
    max_departures = expr(f"{max_runs} * least(copies, longest) * lots")
    series, num_departures = _materialize_with_total(
        _find_candidate_series(schedule, spans, days_back), max_departures
    )

    hot_keys = materialize(spans.filter("lots > 1").select(*_STATION_DAY_KEYS, "lots"))
    # Represent each request as a series with a single run at the request time.
    salted_requests = balanced_join(
        keyed_requests, hot_keys, _STATION_DAY_KEYS, "left"
    ).select(
        *_STATION_DAY_KEYS,
        pmod(xxhash64(*requests.columns), coalesce("lots", lit(1))).alias("lot"),
        struct(*requests.drop(*STATION_KEY).columns).alias("request"),
    )
    single_run_defaults = dict.fromkeys(
        ["first_seconds", "last_seconds", "earliest", "latest"],
        zeroifnull("request.now"),
    )
    single_run_defaults |= dict.fromkeys(["headway_secs", "longest", "copies"], lit(1))
    merged = (
        _prune_trailing_series(series)
        .withColumn("lot", explode(sequence(lit(0), col("lots") - 1)))
        .unionByName(salted_requests, allowMissingColumns=True)
        .repartition(
            compute_task_count(
                requests.sparkSession, num_requests + num_departures, _ROWS_PER_TASK
            ),
            *_STATION_DAY_KEYS,
            "lot",
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in single_run_defaults.items()}
        )
        .withColumn("timeline", xxhash64(*_STATION_DAY_KEYS, "lot"))
    )
    window = Window.partitionBy(*_TIMELINE_KEYS).orderBy(*_board_order("seconds"))
    prior_rows, all_rows = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    counts = {
        "gone": count("days_back").over(prior_rows),
        "total": count("days_back").over(all_rows),
    }
    return expand_upcoming_departures(
        merged, col("earliest"), col("latest"), col("longest")
    ).withColumns(counts)


def _attach_departure_pages(
    timeline: DataFrame, first_page: str, last_page: str
) -> DataFrame:
    """Assign each row to a range of pages and return one row per request and `page`, with that page's `departures`."""
    is_request = col("request").isNotNull()
    departure = when(
        ~is_request, struct("gone", "seconds", "days_back", *DISPLAY_COLUMNS)
    )
    request = when(is_request, struct("request.*", "gone"))
    return (
        timeline.withColumn(
            "page", explode(expr(f"sequence({first_page}, {last_page})"))
        )
        .groupBy(*_TIMELINE_KEYS, "page")
        .agg(
            sort_array(collect_list(departure)).alias("departures"),
            collect_list(request).alias("readers"),
        )
        .select(*STATION_KEY, "reach", "page", "departures", inline("readers"))
    )


def board_entries(
    schedule: BoardSchedule, requests: DataFrame, days_back: int = 0
) -> DataFrame:
    """Return one row per localized request and `departure` on its board, with the departure's `position`.

    `days_back` is the number of previous service dates whose after-midnight runs are included.
    """
    page_size = PAGE_DEPARTURES
    timeline = _build_timeline(
        schedule, requests.filter("length > 0"), days_back
    ).filter("gone < total")
    last_index = "least(gone + coalesce(request.length, 1), total) - 1"
    page_slice = f"slice(departures, int(1 + greatest(gone - page * {page_size}, 0)), int(least(length - ahead, {page_size})))"
    return (
        _attach_departure_pages(
            timeline, f"gone DIV {page_size}", f"({last_index}) DIV {page_size}"
        )
        .withColumn("ahead", expr(f"int(greatest(page * {page_size} - gone, 0))"))
        .selectExpr(
            *requests.columns,
            "ahead",
            f"posexplode({page_slice}) AS (place, departure)",
        )
        .selectExpr(*requests.columns, "ahead + place + 1 AS position", "departure")
    )


def attach_boards(schedule: BoardSchedule, requests: DataFrame) -> DataFrame:
    """Add each localized request's full `board` as an array, which is empty if there are no departures to show.

    Here the page size is `reach` and adjacent pages overlap, so every board fits within a single page.
    """
    timeline = _build_timeline(schedule, requests, days_back=0)
    pages = _attach_departure_pages(
        timeline, "greatest(gone - longest + 1, 0) DIV reach", "gone DIV reach"
    )
    board = "slice(departures, int(gone % reach + 1), least(greatest(length, 0), array_size(departures))) AS board"
    return pages.selectExpr(*requests.columns, board)


def board_rows(
    schedule: BoardSchedule, requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select the rider-facing columns of `board_entries`, plus the request columns in `passthrough_cols`."""
    entries = board_entries(schedule, requests)
    return entries.select(
        "request_id", *passthrough_cols, "position", *display_fields(col("departure"))
    )


def display_fields(departure: Column, wall_clock: bool = False) -> list[Column]:
    """Return the rider-facing columns of a board entry. With `wall_clock`, 24:10 is formatted as 00:10."""
    seconds = departure["seconds"]
    time_cols = time_fields(seconds, col("now"), seconds % DAY if wall_clock else None)
    return [*(departure[name].alias(name) for name in DISPLAY_COLUMNS), *time_cols]
