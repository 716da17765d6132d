"""Strict validation and casting of raw string values from feeds.

The functions return Spark SQL strings, so a whole table can be validated and cast in two JVM calls.
"""

from stopwise.schema import KIND_TYPES

# Accepted format for each field type. Surrounding spaces are allowed; anything else is malformed.
TYPE_PATTERNS = {
    "int": "[+-]?[0-9]{1,9}",
    "number": "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "flag": "(?i:1|true|t|yes|y|0|false|f|no|n)",
    "date": "(?!0000)[0-9]{8}",
    "clock": "[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2}",
}


def _time_to_seconds_sql(column: str) -> str:
    hours = f"substring_index({column}, ':', 1)"
    minutes = f"substring_index(substring_index({column}, ':', 2), ':', -1)"
    seconds = f"substring_index({column}, ':', -1)"
    h, m, s = (f"try_cast({part} AS SMALLINT)" for part in (hours, minutes, seconds))
    return f"{h} * 3600 + {m} * 60 + {s}"


def cast_value_sql(column: str, field_type: str) -> str:
    """Return SQL that casts a string column. The cast never fails, but its result is undefined for malformed input."""
    if field_type == "text":
        return column
    if field_type == "clock":
        return _time_to_seconds_sql(column)
    if field_type == "date":
        return f"try_cast(regexp_replace({column}, '([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})', '$1-$2-$3') AS DATE)"
    return f"try_cast({column} AS {KIND_TYPES[field_type]})"


def is_well_formed(column: str, field_type: str) -> str:
    """Return SQL checking that a value is null or matches its type's format. Dates must be valid and numbers finite."""
    predicate = rf"{column} RLIKE r'\A *{TYPE_PATTERNS[field_type]} *\z'"
    if field_type == "date":
        predicate += f" AND {cast_value_sql(column, field_type)} IS NOT NULL"
    elif field_type == "number":
        predicate += (
            f" AND abs({cast_value_sql(column, field_type)}) < double('infinity')"
        )
    return f"({column} IS NULL OR {predicate})"
