"""Entity resolution: match stops across feeds and batches to physical stations.

There are no manual labels, so weak labels are derived from the history: versions of one stop id are almost
always the same station, and two stops joined by a hop never are. A logistic regression is trained on the name
and position similarity of those pairs, then scores every pair of stops within a radius. It is regularized
towards hand-tuned prior weights, which matter less as the number of training examples grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    collect_set,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stopwise.functions.geo import distance_m, is_usable
from stopwise.operators.components import connected_components
from stopwise.operators.joins import balanced_join
from stopwise.operators.proximity import close_pairs
from stopwise.plans.models.training import fit_logistic, weighted_sum, sigmoid
from stopwise.plans.schedule.calls import find_adjacent_stops
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.schema import BATCH_KEY, FEED_COL, STATION_KEY
from stopwise.sources.tables import read_raw
from stopwise.workspace import materialize, run_concurrently

SEARCH_RADIUS_M = 250.0

# Prior weights for features in [0, 1], and the prior's strength as an approximate number of training examples.
PRIOR_WEIGHTS = {
    "constant": -6.0,
    "shared_words": 4.0,
    "spelling": 4.0,
    "closeness": 4.0,
    "shared_neighbours": 3.0,
}
PRIOR_STRENGTH = 0.1

_NEIGHBOUR_HASHES = 8
_CLOSENESS_SCALE_M = 125.0
_VERSION_COLS = [*STATION_KEY, "name", "lat", "lon"]
_CUBE_RADII = 8

# The only attributes of a stop version that the model's features are computed from.
_ATTRIBUTE_COLS = ["text", "word_counts", "position", "neighbours"]


def _version_key() -> Column:
    """Return a version's stable hash key. It is long and incompressible, so joins use the numeric `version` instead."""
    return unhex(sha1(to_json(struct(*_VERSION_COLS)))).alias("key")


def _normalize_name() -> Column:
    return nullif(
        trim(regexp_replace(lower("name"), r"[^\p{L}\p{M}\p{N}]+", " ")), lit("")
    ).alias("text")


def _tokenize_sql(text_col: str) -> str:
    return f"sort_array(array_distinct(split({text_col}, ' ')))"


def _build_stop_versions(raw_stops: DataFrame) -> DataFrame:
    """Return each stop id's distinct names and positions, with a surrogate key `version` that is stable once materialized."""
    stops = conform("stops", raw_stops, keep=["batch_id"]).filter("stop_id IS NOT NULL")
    versions = stops.groupBy(*_VERSION_COLS).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return versions.withColumn("version", monotonically_increasing_id())


def _compute_document_frequencies(versions: DataFrame) -> DataFrame:
    """Return the document frequencies of each normalized name's tokens, sorted by token."""
    tokens = (
        versions.select(_normalize_name())
        .distinct()
        .selectExpr("text", f"explode({_tokenize_sql('text')}) AS word")
    )
    doc_freqs = materialize(tokens.groupBy("word").agg(F.count("*").alias("texts")))
    freqs_in_token_order = sort_array(collect_list(struct("word", "texts")))["texts"]
    return (
        balanced_join(tokens, doc_freqs, ["word"])
        .groupBy("text")
        .agg(freqs_in_token_order.alias("word_counts"))
    )


def _get_latest_hops(links: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Resolve each link's stops to their latest versions, `src` and `dst`, and add their normalized names."""
    for stop_col, endpoint in (("from_stop_id", "src"), ("to_stop_id", "dst")):
        lookup = latest_versions.selectExpr(
            FEED_COL,
            f"stop_id AS {stop_col}",
            f"latest AS {endpoint}",
            f"text AS {endpoint}_text",
        )
        links = balanced_join(links, lookup, [FEED_COL, stop_col], "left").drop(
            stop_col
        )
    return links.drop(FEED_COL)


def _compute_neighbour_minhashes(hops: DataFrame) -> DataFrame:
    """Compute a MinHash signature of each stop id's neighbour names. Its size is fixed regardless of the stop's degree."""
    neighbour_names = hops.selectExpr(
        "stack(2, src, dst_text, dst, src_text) AS (latest, text)"
    ).dropna()
    # Each slot stores the selected name's unseeded hash. Most stops have two neighbours, so the array compresses well.
    minhashes = [
        min_by(xxhash64("text"), xxhash64(lit(seed), "text"))
        for seed in range(_NEIGHBOUR_HASHES)
    ]
    return (
        neighbour_names.repartition("latest")
        .groupBy("latest")
        .agg(array(*minhashes).alias("neighbours"))
    )


def _build_version_attributes(
    versions: DataFrame, latest_versions: DataFrame, hops: DataFrame
) -> DataFrame:
    """Return each version's matching attributes and the `latest` version of its stop id."""
    position = when(is_usable(col("lat"), col("lon")), struct("lat", "lon")).alias(
        "position"
    )
    return (
        versions.select(*STATION_KEY, "version", _normalize_name(), position)
        .transform(balanced_join, latest_versions.drop("text"), STATION_KEY, "left")
        .transform(
            balanced_join, _compute_document_frequencies(versions), ["text"], "left"
        )
        .transform(
            balanced_join, _compute_neighbour_minhashes(hops), ["latest"], "left"
        )
        .select("version", "latest", *_ATTRIBUTE_COLS)
    )


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("src"),
        greatest(left_col, right_col).alias("dst"),
    ]


def _build_labelled_pairs(attributes: DataFrame, hops: DataFrame) -> DataFrame:
    """Compute features for positive pairs (an older version and its id's latest) and negative pairs (hop endpoints)."""
    records = attributes.select(
        "version", "latest", struct(*_ATTRIBUTE_COLS).alias("a")
    )
    latest_records = records.filter("version = latest").drop("latest")
    positives = records.filter("version != latest").withColumn("label", lit(1))
    negatives = hops.selectExpr("src AS version", "dst AS latest", "0 AS label")
    pairs = positives.unionByName(balanced_join(negatives, latest_records, ["version"]))
    pair_attributes = balanced_join(
        pairs, latest_records.toDF("latest", "b"), ["latest"]
    )
    return pair_attributes.select(
        *_canonical_pair("version", "latest"), "label", *_similarity_features()
    )


def _similarity_features() -> list[Column]:
    """Return the similarity features of the attribute structs `a` and `b`, in PRIOR_WEIGHTS order."""

    def idf_sum_sql(doc_freqs_sql: str) -> str:
        """Sum IDF-style token weights, which down-weight common words such as "park"."""
        return f"aggregate({doc_freqs_sql}, 0D, (sum, texts) -> sum + zeroifnull(1 / log1p(texts)))"

    freq_if_shared_sql = "(word, texts) -> if(contains(' ' || b.text || ' ', ' ' || word || ' '), texts, NULL)"
    shared_weight_sql = idf_sum_sql(
        f"zip_with({_tokenize_sql('a.text')}, a.word_counts, {freq_if_shared_sql})"
    )
    features = {
        "constant": lit(1.0),
        "shared_words": expr(
            f"{shared_weight_sql} / least({idf_sum_sql('a.word_counts')}, {idf_sum_sql('b.word_counts')})"
        ),
        "spelling": expr(
            "1 - levenshtein(a.text, b.text) / greatest(length(a.text), length(b.text))"
        ),
        "closeness": exp(
            -distance_m(col("a.position"), col("b.position")) / _CLOSENESS_SCALE_M
        ),
        "shared_neighbours": sum(
            expr(f"int(a.neighbours[{slot}] = b.neighbours[{slot}])")
            for slot in range(_NEIGHBOUR_HASHES)
        )
        / _NEIGHBOUR_HASHES,
    }
    return [zeroifnull(features[name]).alias(name) for name in PRIOR_WEIGHTS]


def _fit_weights(labelled_pairs: DataFrame, prior_strength: float) -> Sequence[float]:
    """Fit the model on the labelled pairs with balanced class weights, and return the feature weights.

    Versions of one stop id have the same neighbours by construction, so that feature would leak the label
    and dominate the others. It is zeroed during training and keeps its prior weight.
    """
    examples = labelled_pairs.withColumn("shared_neighbours", lit(0.0))
    class_counts = examples.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    class_weight = lit(
        [(min(class_counts) + 1) / (count + 1) for count in class_counts]
    )[col("label")]
    features = list(map(col, PRIOR_WEIGHTS))
    prior = list(PRIOR_WEIGHTS.values())
    return fit_logistic(
        examples.withColumn("weight", class_weight), features, prior, prior_strength
    )


def _predict_matches(
    attributes: DataFrame, versions: DataFrame, probability: Column, radius_m: float
) -> DataFrame:
    """Return the predicted matches within the radius. Candidate pairs are scored per tile as they are generated.

    Versions with identical attributes would score the same, so the one with the smallest key represents them and
    the others are paired with it. Duplicates are first detected by hash, so only their attributes are shuffled.
    """
    located = attributes.filter("position IS NOT NULL").select(
        "version", struct(*_ATTRIBUTE_COLS).alias("a")
    )
    located = located.withColumn("digest", xxhash64("a"))
    duplicate_hashes = materialize(
        located.groupBy("digest").count().filter("count > 1")
    )
    flagged = balanced_join(located, duplicate_hashes, ["digest"], "left").drop(
        "digest"
    )
    duplicates = materialize(flagged.filter("count IS NOT NULL").drop("count"))
    keyed_duplicates = versions.join(duplicates, "version").select(
        "a", "version", _version_key()
    )
    representatives = materialize(
        keyed_duplicates.groupBy("a").agg(min_by("version", "key").alias("leader"))
    )
    duplicate_pairs = (
        balanced_join(duplicates, representatives, ["a"])
        .filter("version != leader")
        .withColumn("b", col("a"))
    )
    points = representatives.select("leader", "a.*").union(
        flagged.filter("count IS NULL").select("version", "a.*")
    )
    nearby_pairs = close_pairs(points, radius_m, cube_radii=_CUBE_RADII).select(
        *_canonical_pair("a.leader", "b.leader"), probability
    )
    return nearby_pairs.union(
        duplicate_pairs.select(*_canonical_pair("leader", "version"), probability)
    ).filter("probability >= 0.5")


def _stations(versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Group versions into stations: connected components of the matches, identified by their smallest version key."""
    edges = matches.selectExpr(
        "'' AS graph", "string(src) AS src", "string(dst) AS dst"
    )
    components = connected_components(edges).selectExpr(
        "bigint(node) AS version", "bigint(component) AS component"
    )
    endpoints = matches.selectExpr("explode(array(src, dst)) AS version", "probability")
    best_scores = endpoints.groupBy("version").agg(
        F.max("probability").alias("match_probability")
    )
    members = materialize(
        versions.join(components.join(best_scores, "version"), "version", "left")
    )
    matched = members.filter("component IS NOT NULL")
    stations = matched.groupBy("component").agg(
        F.min(_version_key()).alias("key"),
        F.max(when(col("name").isNotNull(), struct("last_batch_id", "name")))[
            "name"
        ].alias("station_name"),
        F.count("*").alias("versions"),
        array_size(collect_set(FEED_COL)).cast("long").alias("feeds"),
    )
    unmatched = members.filter("component IS NULL").withColumns(
        {
            "key": _version_key(),
            "station_name": col("name"),
            "versions": lit(1),
            "feeds": isnotnull(FEED_COL).cast("long"),
        }
    )
    return (
        balanced_join(matched, stations, ["component"])
        .unionByName(unmatched)
        .selectExpr(
            *_VERSION_COLS,
            "first_batch_id",
            "last_batch_id",
            "lower(hex(key)) AS station_id",
            "station_name",
            "versions",
            "feeds",
            "match_probability",
        )
    )


def match_stations(
    raw_stops: DataFrame,
    raw_stop_times: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Return every historical version of every stop with the `station_id` of its physical station.

    Labels derived from the history override the model's predictions. `versions` and `feeds` are per-station
    counts, and `station_name` is the station's most recent name. `match_probability` is the model's score for
    the version's best match, or null if the version is unmatched.
    """
    stop_times = conform("stop_times", raw_stop_times, keep=["batch_id"])
    jobs = [
        lambda: materialize(_build_stop_versions(raw_stops)),
        lambda: find_adjacent_stops(stop_times, [*BATCH_KEY, "trip_id"]),
    ]
    versions, links = run_concurrently(raw_stops.sparkSession, lambda job: job(), jobs)
    latest_struct = F.max(
        struct("last_batch_id", _version_key(), "version", _normalize_name())
    ).alias("newest")
    latest_versions = (
        versions.groupBy(*STATION_KEY)
        .agg(latest_struct)
        .selectExpr(*STATION_KEY, "newest.version AS latest", "newest.text")
    )
    latest_versions = materialize(latest_versions)
    hops = materialize(_get_latest_hops(links, latest_versions))
    attributes = materialize(_build_version_attributes(versions, latest_versions, hops))
    labelled_pairs = materialize(_build_labelled_pairs(attributes, hops))
    weights = _fit_weights(labelled_pairs, prior_strength)
    score_from_attributes, score_from_features = (
        sigmoid(weighted_sum(features, weights)).alias("probability")
        for features in (_similarity_features(), map(col, PRIOR_WEIGHTS))
    )
    predicted_matches = _predict_matches(
        attributes, versions, score_from_attributes, radius_m
    ).join(labelled_pairs, ["src", "dst"], "left_anti")
    matches = predicted_matches.union(
        labelled_pairs.filter("label = 1").select("src", "dst", score_from_features)
    )
    return _stations(versions, materialize(matches))


def station_matching(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Assign each physical station one id across feeds and batches, even if its stop id, name or position varies."""
    return match_stations(
        read_raw(spark, data_dir, "stops"),
        read_raw(spark, data_dir, "stop_times"),
        radius_m,
    )
