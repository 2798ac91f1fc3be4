"""DuckDB equivalents of this package's expressions, used to build the reference SQL for query tests."""

from string import ascii_lowercase, ascii_uppercase

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"


def instant(text: str) -> str:
    """Return SQL that parses ISO 8601 text to a UTC timestamp truncated to seconds, or null if invalid."""
    offset_minutes = (
        f"(TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT))"
    )
    sign = f"CASE WHEN length({text}) < 25 THEN 0 WHEN {text}[-6] = '+' THEN 1 WHEN {text}[-6] = '-' THEN -1 END"
    return (
        f"CASE WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}') "
        f"THEN TRY_CAST({text}[:19] AS TIMESTAMP) - to_minutes(coalesce({sign} * {offset_minutes}, 0)) END"
    )


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number}::DOUBLE END"


def cents(amount: str) -> str:
    return f"round({amount}::DOUBLE * 100)"


def filled(*columns: str) -> str:
    """Return a SQL predicate that is true if no column is null, empty or a NaN amount. Never evaluates to null."""
    check_overrides = {"total_amount": "isnan(total_amount)"}
    missing_checks = (
        check_overrides.get(column, f"{column}::VARCHAR = ''") for column in columns
    )
    return "(" + " AND ".join(f"({check}) IS FALSE" for check in missing_checks) + ")"


def normalize_text(text: str) -> str:
    return f"translate(trim({text}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def concat_matching_names(conditions: dict[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {case_exprs}), '')"


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def great_circle_km(origin: str, destination: str) -> str:
    """Return SQL for the haversine distance in km between two rows with latitude and longitude columns."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({destination}.latitude - {origin}.latitude) / 2), 2)
        + cos(radians({origin}.latitude)) * cos(radians({destination}.latitude))
          * pow(sin(radians({destination}.longitude - {origin}.longitude) / 2), 2)))"""
