"""Strict parsing of numbers and dates from strings.

Spark's casts also accept `1.5d`, `0x1p3`, `inf`, `2024-1` and padded values. These parsers accept
only standard formats and return null for anything else instead of failing the job.
The functions take and return Spark SQL expression strings.
"""

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Bit flags for the types that can be inferred, from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def matches(expr: str, pattern: str) -> str:
    """Check whether the entire string matches the regex."""
    return rf"({expr} RLIKE r'\A(?:{pattern})\z')"


def parse_as(expr: str, type_name: str) -> str:
    """Parse a string as the given type, or return null if it is invalid. NaN is a valid double."""
    format_checks = {
        "int": _is_bare_number(expr),
        "bigint": _is_bare_number(expr),
        "double": f"{_is_bare_number(expr)} OR {expr} = 'NaN'",
        "date": matches(expr, ISO_DATE_PATTERN),
    }
    value = f"try_cast({expr} AS {type_name})"
    return (
        f"if({format_checks[type_name]}, {value}, NULL)"
        if type_name in format_checks
        else value
    )


def parse_finite_double(expr: str) -> str:
    """Parse a manually entered number as a finite double or null, ignoring surrounding spaces."""
    value = f"try_cast({expr} AS double)"
    # Malformed values are common here, and a failed cast costs far more than the regex check.
    is_valid = (
        f"{matches(expr, f' *{DECIMAL_PATTERN} *')} AND abs({value}) < double('inf')"
    )
    return f"if({is_valid}, {value}, NULL)"


def compatible_type_mask(expr: str) -> str:
    """Return a bitmask of the types a string parses as. Aggregate with `bit_and` for a column."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    int_mask = bigint_mask | _TYPE_BITS["int"]
    # Cheap checks avoid most regex matching: ':' sorts after the digits, and only doubles have '.'.
    return f"""CASE
        WHEN {expr} IS NULL THEN NULL
        WHEN {expr} >= ':' THEN if({expr} = 'NaN', {double_mask}, 0)
        WHEN contains({expr}, '.') THEN if({parse_as(expr, "double")} IS NULL, 0, {double_mask})
        WHEN {matches(expr, INTEGER_PATTERN)} THEN CASE
            WHEN try_cast({expr} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {int_mask}
            WHEN try_cast({expr} AS bigint) IS NOT NULL THEN {bigint_mask}
            ELSE {double_mask} END
        WHEN {matches(expr, DECIMAL_PATTERN)} THEN {double_mask}
        WHEN {parse_as(expr, "date")} IS NOT NULL THEN {_TYPE_BITS["date"]}
        ELSE 0 END"""


def narrowest_type(mask: str) -> str:
    """Return the narrowest type in a `compatible_type_mask`, or 'string' if it is 0 or null."""
    cases = " ".join(
        f"WHEN {mask} & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"


def _is_bare_number(expr: str) -> str:
    """Check that a string castable to a number has no padding, suffix, keyword or hex notation.

    Checking the first and last characters is cheaper than a regex match.
    """
    return (
        f"{expr} >= '+' AND {expr} < ':' AND contains('.0123456789', substring({expr}, -1)) "
        f"AND NOT contains({expr}, 'x') AND NOT contains({expr}, 'X')"
    )
