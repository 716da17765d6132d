"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, every document is emitted once, and a second time with
probability 0.4. The cube method samples the extra copies so that the source's word and document totals
are met. Its flight phase runs on blocks of bounded size and repeats on merged blocks of undecided units,
until one small landing phase per source remains. Sampling uses only ids and sizes; texts are joined at the end.

Duplicate rows (same id, source and text, counted in the `twins` column) are sampled as one unit and
split its copies evenly, so a heavily duplicated row never skews a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stopwise.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from stopwise.llm.tables import pack_rows, document_key, materialize_step, unpack_rows
from stopwise.llm.words import word_count
from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import number_rows
from stopwise.sources.tables import union_all

# Number of documents that one task balances at a time.
BLOCK_UNITS = 8192

WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: dict[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key None matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the `pattern` weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("mix", lit(0)),
            ["mix"],
            [asc_nulls_last("source")],
            "place",
        )
        weights = lit([float(weight) for weight in pattern])
        return ranked.select(
            *sources.columns, weights[(col("place") - 1) % len(pattern)].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    A budget of `volume` times the total word count is allocated in proportion to the `weight` column that
    `weigh` adds to a DataFrame of sources. Each source is capped at `max_repeats` times its size. Any excess
    is redistributed to the other sources by weight, or dropped once all sources are capped.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its target word count.

    Uses water-filling: the words per unit of weight increase until no further source reaches its cap.
    """
    totals = units.groupBy("source").agg(
        expr("sum(size * twins) AS source_size"), count("*").alias("units")
    )
    sources = materialize_step(config.weigh(totals))
    cap = col("source_size") * float(config.max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = F.sum("source_size") * float(config.volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _balance(block: pa.Table, seed: int) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is its source's only block.

    The result does not depend on the input row order.
    """
    block = block.sort_by(
        [(column, "ascending") for column in ("doc_id", "content", "chance")]
    )
    seed_parts = [
        seed,
        *(block[column][0].as_py() for column in ("source", "blocks", "block")),
    ]
    rng = np.random.default_rng(xxhash.xxh3_64_intdigest(ascii(seed_parts).encode()))
    sizes = block["size"].to_numpy()
    probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, sizes, rng)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )


def _sample_units(units: DataFrame, seed: int) -> DataFrame:
    """Resolve every unit's inclusion probability (`chance`) to 0 or 1."""
    fan_in = max(2, BLOCK_UNITS // LANDING_UNITS)
    is_undecided = expr("chance > 0 AND chance < 1")
    decided = [units.filter(~is_undecided)]
    while True:
        bucketed = units.filter(is_undecided).withColumn(
            "block", pmod(xxhash64("doc_id", "content"), "blocks")
        )
        blocks = bucketed.groupBy("source", "block")
        balanced = materialize_step(
            blocks.applyInArrow(
                lambda block: _balance(block, seed), bucketed.schema.toNullable()
            )
        ).drop("block")
        decided.append(balanced.filter(~is_undecided))
        if balanced.filter(is_undecided).isEmpty():
            return union_all(decided)
        units = balanced.withColumn("blocks", ceil(col("blocks") / fan_in))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return materialize_step(
        docs.select(
            document_key("source").alias("key"),
            "source",
            word_count("text").alias("size"),
        )
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per `key` with its input row count (`twins`) and total output row count (`copies`)."""
    units = doc_sizes.groupBy("key.doc_id", "key.content", "source", "size").agg(
        count("*").alias("twins")
    )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct("source")
    targets = (
        _compute_source_targets(units, config)
        .withColumn("stratum", stratum)
        .drop("source")
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "twins"
    )
    units = balanced_join(
        units.withColumn("stratum", stratum), targets, ["stratum"]
    ).select(
        *units.columns,
        "source_size",
        "target",
        floor(expected_copies).alias("sure"),
        (expected_copies - floor(expected_copies)).alias("chance"),
        ceil(col("units") / BLOCK_UNITS).alias("blocks"),
    )
    sampled = _sample_units(units, config.seed).withColumn(
        "copies", expr("sure + bigint(chance)")
    )
    key = struct("doc_id", "content").alias("key")
    return sampled.select(
        key, "source", "size", "source_size", "target", "twins", "copies"
    )


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to the plan on `key` and split each key's `copies` as evenly as possible across its rows."""
    is_divisible = col("copies") % col("twins") == 0
    joined = balanced_join(rows, plan.filter(is_divisible), ["key"]).withColumn(
        "twin", lit(1)
    )
    uneven_plan = plan.filter(~is_divisible)
    if not uneven_plan.isEmpty():
        uneven_rows = materialize_step(
            balanced_join(rows, uneven_plan, ["key"]).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        joined = joined.unionByName(
            number_rows(uneven_rows, ["key"], ["serial"], "twin").drop("serial")
        )
    return joined.withColumn(
        "copies", expr("CAST((copies + twins - twin) DIV twins AS INT)")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and number of `copies`.

    Null is treated as its own source, a null text has size 0, and a source with no words is excluded from
    the mix. Null ids and duplicate rows are ordinary documents. The plan does not depend on row order or
    partitioning.
    """
    doc_sizes = _compute_doc_sizes(docs)
    planned = _with_copies(
        doc_sizes.select("key"), _build_sampling_plan(doc_sizes, config)
    )
    return planned.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated the number of times given by `plan_mix`."""
    plan = (
        _build_sampling_plan(_compute_doc_sizes(docs), config)
        .filter("copies > 0")
        .select("key", "twins", "copies")
    )
    rows = _with_copies(pack_rows(docs, key=document_key("source")), plan)
    return unpack_rows(rows.select("row", explode(array_repeat(lit(0), col("copies")))))
