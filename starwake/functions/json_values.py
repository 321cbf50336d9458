"""Strict, typed JSON parsing that never raises on malformed input.

Text is parsed to a variant, which distinguishes a missing key from an explicit null, and a number from a
numeric string. A ``Field`` then determines the value to store and which validation rule it violates, if any.

These functions take and return Spark SQL strings. They are used inside array lambdas, a few hundred terms at a
time, and building that many ``Column`` objects takes longer than running a small load.
"""

from dataclasses import dataclass

# Variant type accepted for each target column type.
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "timestamp_ntz": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}
# Variants store integers wider than 64 bits as decimals, and those longer than 38 digits as doubles.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"
_DECIMAL_OVERFLOW_THRESHOLD = "1e38"

# Fast path: nearly all timestamps use this format, which a plain cast parses correctly.
_ISO_COMMON_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\dZ?\z"
# All ISO 8601 formats: a calendar, week or ordinal date with an optional time and zone. Minutes and seconds are
# optional, and the last time unit may be fractional. Date and time must both use separators or both omit them.
_ISO_FULL_PATTERN = (
    r"\A(?!0000|\d{4}-[^T]*T\d{3}|\d{4}[W\d]+[T ]\d\d:)(\d{4})(-?)(?:(\d\d)\2(\d\d)|W(\d\d)\2([1-7])|(\d{3}))"
    r"(?:(?:T| (?=\d\d:))([01]\d|2[0-3]|24(?![0:.,]*[1-9]))(?:(:?)([0-5]\d)(?:\9([0-5]\d|(?<=59|59:)60))?)?"
    r"(?:[.,](\d+))?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)
_ISO_GROUPS = {"year": 1, "month": 3, "day": 4, "week": 5, "weekday": 6, "ordinal": 7}
_ISO_GROUPS |= {"hour": 8, "minute": 10, "second": 11, "fraction": 12}


def parse_as(text: str, sql_type: str) -> str:
    """Parse ``text`` as ``sql_type``, returning null unless the entire input is one valid JSON value of that type.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the text in an array with
    its own hash as a final sentinel verifies that the parser consumed the entire input.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_fully_parsed = f"try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        "parsed",
        wrapped,
        f"IF({is_fully_parsed}, try_variant_get(parsed, '$[0]', '{sql_type}'), NULL)",
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that an expensive expression is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def string_value(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def is_blank(variant: str) -> str:
    """Check whether a variant is missing, null or an empty string."""
    return f"coalesce(try_cast({variant} AS string), '') = ''"


def json_type(variant_type: str) -> str:
    """Map a variant type to its JSON type name: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return f"""CASE
        WHEN {variant_type} = 'VOID' THEN 'null'
        WHEN {variant_type} IN ('STRING', 'BOOLEAN') THEN lower({variant_type})
        WHEN startswith({variant_type}, 'ARRAY') THEN 'array'
        WHEN startswith({variant_type}, 'OBJECT') THEN 'object'
        ELSE 'number'
    END"""


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any zone offset. Invalid input yields null.

    A leap second rolls over to the start of the next minute, and 24:00 to the start of the next day.
    """
    group_refs = ";".join(f"${group_index}" for group_index in _ISO_GROUPS.values())
    fallback = let(
        "iso_parts",
        f"split(regexp_replace(iso, r'{_ISO_FULL_PATTERN}', '{group_refs}'), ';')",
        _timestamp_from_parts("iso_parts"),
    )
    fast_path = f"WHEN iso RLIKE r'{_ISO_COMMON_PATTERN}' THEN try_cast(left(iso, 19) AS timestamp_ntz)"
    return let(
        "iso",
        text,
        f"CASE {fast_path} WHEN iso RLIKE r'{_ISO_FULL_PATTERN}' THEN {fallback} END",
    )


def _timestamp_from_parts(parts: str) -> str:
    """Build a timestamp from an array of ``_ISO_GROUPS`` captures, or return null if the date is invalid."""
    year, month, day, week, weekday, ordinal, hour, minute, second, fraction = (
        f"{parts}[{index}]" for index in range(len(_ISO_GROUPS))
    )
    week_date = f"date_add(trunc(make_date(int({year}), 1, 4), 'week'), 7 * int({week}) + int({weekday}) - 8)"
    ordinal_date = f"date_add(make_date(int({year}), 1, 1), int({ordinal}) - 1)"
    date = f"""CASE
        WHEN {week} <> '' THEN IF(weekofyear({week_date}) = int({week}), {week_date}, NULL)
        WHEN {ordinal} <> '' THEN IF(year({ordinal_date}) = int({year}), {ordinal_date}, NULL)
        ELSE try_cast(concat_ws('-', {year}, {month}, {day}) AS date)
    END"""
    seconds = f"""3600 * int('0' || {hour}) + 60 * int('0' || {minute}) + int('0' || {second})
        + cast('0.' || rpad({fraction}, 12, '0') AS decimal(12, 12))
        * CASE WHEN {second} <> '' THEN 1 WHEN {minute} <> '' THEN 60 ELSE 3600 END"""
    return f"cast({date} AS timestamp_ntz) + make_dt_interval(0, 0, 0, floor({seconds}, 6))"


@dataclass(frozen=True)
class Field:
    """Mapping from a top-level JSON key to a target column, with its validation rules.

    ``convert`` performs the expensive variant conversion. The other methods take both the variant and the converted
    value, and inspect the variant only when the converted value is null.
    """

    key: str
    column: str
    sql_type: str
    max_length: int | None = None
    required: bool = False
    nullable: bool = True
    if_absent: bool | int | None = None

    def convert(self, variant: str) -> str:
        """Cast the variant to the column type, returning null on a JSON type mismatch or a failed cast."""
        if self.sql_type == "timestamp_ntz":
            return parse_timestamp(string_value(variant))
        type_matches = (
            f"schema_of_variant({variant}) = '{_ACCEPTED_VARIANT_TYPES[self.sql_type]}'"
        )
        return f"IF({type_matches}, try_cast({variant} AS {self.sql_type}), NULL)"

    def stored(self, variant: str, converted: str) -> str:
        """Return the value to store: ``converted`` if valid, the default if the key is missing, otherwise null."""
        if self.max_length is not None:
            return f"IF(length({converted}) <= {self.max_length}, {converted}, NULL)"
        if self.if_absent is not None:
            return f"IF({variant} IS NULL, {self.if_absent}, {converted})"
        return converted

    def violation(self, variant: str, converted: str) -> str:
        """Return the first validation rule that the value violates, or null if it is valid."""
        variant_type = f"schema_of_variant({variant})"
        cases = {}
        if self.max_length is not None:
            cases[f"length({converted}) > {self.max_length}"] = "'too_long'"
        cases[f"{converted} IS NOT NULL"] = "NULL"
        cases[f"{variant} IS NULL"] = "'missing'" if self.required else "NULL"
        cases[f"is_variant_null({variant})"] = "NULL" if self.nullable else "'null'"
        if self.sql_type in ("int", "bigint"):
            overflows = f"{variant_type} = 'DOUBLE' AND abs(try_cast({variant} AS double)) >= {_DECIMAL_OVERFLOW_THRESHOLD}"
            cases[f"{variant_type} RLIKE r'{_INTEGER_TYPE_PATTERN}' OR {overflows}"] = (
                "'out_of_range'"
            )
        if self.sql_type == "timestamp_ntz":
            cases[f"{variant_type} = 'STRING'"] = "'bad_timestamp'"
        branches = " ".join(
            f"WHEN {condition} THEN {rule}" for condition, rule in cases.items()
        )
        return f"CASE {branches} ELSE 'wrong_type' END"


class LengthField(Field):
    """A string field stored as its length in code points, or 0 if it is missing or null."""

    def stored(self, variant: str, converted: str) -> str:
        return f"IF({variant} IS NULL OR is_variant_null({variant}), 0, length({converted}))"
