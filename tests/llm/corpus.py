"""Small test corpora and shared helpers. All text is synthetic."""

import os
import random
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopwise.statements import statement

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    row key spans cut chunk bucket band node label digest weight size copies twin chance block content host path rule
    verdict bound fit score predicted n_tokens n_words text_id token_ids secrets fingerprint dimensions shard rank
    _key_hash
""".split() + ["with.dot", "with space"]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "a"),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, generate_text(1, 40), "a"),
    (6, generate_text(1, 40), "a"),
    (6, generate_text(2, 40), "b"),
    (7, generate_text(1, 40), None),
    (None, generate_text(1, 40), "b"),
    (None, None, None),
    (-(2**63), "naïve\u00a0café 東京 🙂\x00\x1c end", "é"),
    (2**63 - 1, f"{generate_text(3, 60_000)} {generate_text(2, 40)}", "a"),
    (8, "x" * 300_000, ""),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples. The source defaults to "web"."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_rows_pass_through(
    actual_rows: list, input_rows: list[tuple], added_columns: set[str]
) -> None:
    """Assert each row of `with_conflicting_columns(documents(input_rows))` appears once, unchanged except for `added_columns`."""
    assert Counter(
        (row.doc_id, row.text, row.source) for row in actual_rows
    ) == Counter(input_rows)
    assert all(
        row[name] == "mine"
        for row in actual_rows
        for name in set(CONFLICTING_COLUMNS) - added_columns
    )


def sample_dir(scale: str = "0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale}"


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(statement(name)).fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
