"""Expressions for splitting CSV lines, parsing fields and inferring field types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntFlag, auto
from string import digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.columns import as_column

# Matches a comma and the field after it. As in Spark's reader, a field is quoted only if it starts with a quote.
# Possessive quantifiers prevent a stack overflow in Java's regex engine on long fields.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_BOOLEAN_PATTERN = r"(?i:true|false)"

# Patterns for a record's concatenated numeric fields. If they match, a field is valid exactly when its cast succeeds.
# The digits are enumerated because Java then uses a lookup table, which is several times faster than a range check.
_NUMERIC_CHARS_PATTERNS = {
    "int": f"[-+{digits}]*",
    "bigint": f"[-+{digits}]*",
    "double": f"[-+.{digits}]*",
}

# Values guaranteed to be valid for a type without a further range or calendar check. Leap days are excluded.
_VALID_DATE_PATTERN = r"\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,15}+",
    "decimal(38,0)": r"-?\d{1,15}+|-?[1-9]\d{19,36}+",
    "double": r"-?\d++\.\d*+|-?\d{1,15}+|-?\.\d++",
    "date": _VALID_DATE_PATTERN,
    "timestamp_ntz": rf"{_VALID_DATE_PATTERN}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?",
    "boolean": _BOOLEAN_PATTERN,
    "string": r'[^,"]++|"[^"]*+"',
}


@dataclass(frozen=True)
class LiteralFormat:
    """Regex patterns for the accepted double and timestamp literals."""

    double: str
    time: str

    def pattern(self, data_type: str) -> str | None:
        """Return the regex for ``data_type``, or ``None`` if validation is left to Spark's cast."""
        return {
            "int": _INTEGER_PATTERN,
            "bigint": _INTEGER_PATTERN,
            "double": self.double,
            "date": _DATE_PATTERN,
            "timestamp_ntz": self.time,
            "boolean": _BOOLEAN_PATTERN,
        }.get(data_type)


# Format for columns with a declared type, e.g. 12, -3.5, .80 and 2024-01-31 23:59:59.
PLAIN_FORMAT = LiteralFormat(
    double=_DECIMAL_PATTERN, time=rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"
)

# Format for type inference: also accepts exponents, NaN, ISO timestamps, fractional seconds and date-only timestamps.
EXTENDED_FORMAT = LiteralFormat(
    double=rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?|NaN|-?Inf|[+-]?Infinity",
    time=rf"{_DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?",
)


class CsvField(NamedTuple):
    """The raw text of a field and its target data type."""

    text: Column
    data_type: str


class TypeFlags(IntFlag):
    """The types a value can be parsed as. A bitwise AND over a column gives the types valid for all its values."""

    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    DATE = auto()
    TIMESTAMP = auto()
    BOOLEAN = auto()
    # Not a type: unset when an integer, such as a long id, would lose precision as a double.
    EXACT = auto()


# Every integer up to this value has a distinct double representation.
MAX_SAFE_INTEGER = 2**53 - 1

_DOUBLE_AND_WIDER = TypeFlags.DOUBLE | TypeFlags.EXACT
_BIGINT_AND_WIDER = TypeFlags.BIGINT | TypeFlags.DECIMAL | _DOUBLE_AND_WIDER

# Spark type name for each flag, in order of preference.
_TYPE_NAME_BY_FLAG = {
    TypeFlags.INT: "int",
    TypeFlags.BIGINT: "bigint",
    TypeFlags.DECIMAL: "decimal(38,0)",
    TypeFlags.DOUBLE: "double",
    TypeFlags.DATE: "date",
    TypeFlags.TIMESTAMP: "timestamp_ntz",
    TypeFlags.BOOLEAN: "boolean",
}


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_fields(line: Column | str) -> Column:
    """Split a line on commas outside quotes into an array of unquoted, untrimmed fields."""
    text = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(text.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(text, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_field(
    field: Column, data_type: str, literal_format: LiteralFormat = PLAIN_FORMAT
) -> Column:
    """Parse the field as ``data_type``, returning null if it is empty or unparseable.

    A plain cast would also accept padded numbers, ``12d`` as a double, ``y`` as true and ``2024`` as a timestamp.
    """
    if data_type == "string":
        return F.nullif(field, F.lit(""))
    pattern = literal_format.pattern(data_type)
    value = field.try_cast(data_type)
    return F.when(_matches(field, pattern), value) if pattern else value


def parse_fields(fields: Mapping[str, CsvField]) -> dict[str, Column]:
    """Parse each field of a record as ``parse_field`` does.

    Numeric fields are matched individually only if one of them contains an invalid character.
    """

    def all_chars_valid(chars_pattern: str) -> Column:
        numeric_fields = [
            text
            for text, data_type in fields.values()
            if _NUMERIC_CHARS_PATTERNS.get(data_type) == chars_pattern
        ]
        return _matches(F.concat_ws("", *numeric_fields), chars_pattern)

    chars_valid_by_type = {
        data_type: all_chars_valid(chars_pattern)
        for data_type, chars_pattern in _NUMERIC_CHARS_PATTERNS.items()
    }

    def parse_value(text: Column, data_type: str) -> Column:
        if data_type not in chars_valid_by_type:
            return parse_field(text, data_type)
        return F.when(
            chars_valid_by_type[data_type]
            | _matches(text, PLAIN_FORMAT.pattern(data_type)),
            text.try_cast(data_type),
        )

    return {name: parse_value(*field) for name, field in fields.items()}


def build_fast_path_pattern(column_flags: Sequence[int | None]) -> str:
    """Build a regex for lines whose fields are guaranteed to satisfy ``column_flags``.

    A ``None`` entry matches only an empty field. A line that does not match may still satisfy the flags,
    so it must be split and checked field by field.
    """

    def build_field_pattern(flags: int | None) -> str:
        if flags is None:
            return ""
        is_long_id = flags & TypeFlags.BIGINT and not flags & TypeFlags.EXACT
        return (
            r"-?\d{1,18}+|-?[1-8]\d{18}"
            if is_long_id
            else _FAST_PATH_PATTERNS[resolve_type_name(flags)]
        )

    return (
        r"\A"
        + ",".join(
            f'(?:{pattern}|"(?:{pattern})?"|)'
            for pattern in map(build_field_pattern, column_flags)
        )
        + r"\z"
    )


def infer_type_flags(field: Column) -> Column:
    """Infer the ``TypeFlags`` of a field. An empty field yields null, as it does not constrain the column type."""

    def flags_lit(flags: TypeFlags | int) -> Column:
        return F.lit(int(flags))

    as_bigint = field.try_cast("bigint")
    length = F.octet_length(field)
    numeric_flags = (
        F.when(field.contains(".") | (length > 38), flags_lit(_DOUBLE_AND_WIDER))
        .when(
            (length < 10) | as_bigint.between(-(2**31), 2**31 - 1),
            flags_lit(TypeFlags.INT | _BIGINT_AND_WIDER),
        )
        .when(
            as_bigint.between(-MAX_SAFE_INTEGER, MAX_SAFE_INTEGER),
            flags_lit(_BIGINT_AND_WIDER),
        )
        .when(F.isnotnull(as_bigint), flags_lit(_BIGINT_AND_WIDER & ~TypeFlags.EXACT))
        .otherwise(flags_lit(TypeFlags.DECIMAL | _DOUBLE_AND_WIDER))
    )
    return (
        F.when(_matches(field, PLAIN_FORMAT.double), numeric_flags)
        .when(
            F.isnotnull(parse_field(field, "date")),
            flags_lit(TypeFlags.DATE | TypeFlags.TIMESTAMP),
        )
        .when(
            F.isnotnull(parse_field(field, "timestamp_ntz", EXTENDED_FORMAT)),
            flags_lit(TypeFlags.TIMESTAMP),
        )
        .when(_matches(field, _BOOLEAN_PATTERN), flags_lit(TypeFlags.BOOLEAN))
        .when(_matches(field, EXTENDED_FORMAT.double), flags_lit(_DOUBLE_AND_WIDER))
        .when(field != "", flags_lit(0))
    )


def resolve_type(type_flags: Column | str, among: TypeFlags = ~TypeFlags(0)) -> Column:
    """Return the name of the most preferred type set in both ``type_flags`` and ``among``, or ``string`` if none is."""
    flags = as_column(type_flags)
    candidates = [
        F.when(flags.bitwiseAND(int(flag)) != 0, name)
        for flag, name in _TYPE_NAME_BY_FLAG.items()
        if flag in among
    ]
    return F.coalesce(*candidates, F.lit("string"))


def resolve_type_name(flags: int) -> str:
    """Resolve flags on the driver, like ``resolve_type``. Prefers ``string`` to a double that would round an id."""
    flags = flags if flags & TypeFlags.EXACT else flags & ~TypeFlags.DOUBLE
    return next(
        (name for flag, name in _TYPE_NAME_BY_FLAG.items() if flag & flags), "string"
    )
