"""Canonical JSON from built-in functions: sorted keys, no white space, and one spelling for each number.

Numbers are laid out as RFC 8785 does, but from their own decimal digits, so that none is ever rounded.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    least,
    left,
    length,
    lit,
    lpad,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    rtrim,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from lintel.functions.columns import named_struct

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'

_ColumnTransform = Callable[[Column], Column]


def _let(value: Column, use: _ColumnTransform) -> Column:
    """Compute ``value`` once, however often ``use`` reads it."""
    return transform(array(value), use)[0]


def _format_number(number: Column) -> Column:
    """The number that is 0.``digits`` times ten to the power of ``point``."""
    digits = number["digits"]
    point = number["point"]
    dot = lit(".")
    size = length(digits)
    small = least(F.abs(point), lit(21)).cast("int")
    mantissa = regexp_replace(digits, r"\A(.)(?=.)", "$1.")
    return (
        when(point.between(size, 21), rpad(digits, small, "0"))
        .when(
            point.between(1, 21),
            concat(left(digits, small), dot, substr(digits, small + 1)),
        )
        .when(point.between(-5, 0), concat(lit("0."), lpad(digits, size + small, "0")))
        .otherwise(concat(mantissa, when(point > 0, "e+").otherwise("e"), point - 1))
    )


def _normalize_number(token: Column) -> Column:
    """A number whose exponent has more than 18 digits stays as it is."""
    sign, whole, fraction, exponent = (
        regexp_extract(token, r"(-?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    power = (
        when(exponent == "", 0)
        .otherwise(exponent.try_cast("decimal(18,0)"))
        .cast("long")
    )

    def respelt(digits: Column) -> Column:
        number = named_struct(
            digits=rtrim(digits, lit("0")),
            point=length(digits) - length(fraction) + power,
        )
        return when(digits == "", "0").otherwise(
            coalesce(concat(sign, _let(number, _format_number)), token)
        )

    is_plain = token.rlike(r"\A-?[1-9][0-9]{0,20}\z")
    return when(is_plain, token).otherwise(
        _let(ltrim(concat(whole, fraction), lit("0")), respelt)
    )


def _map_tokens(
    text: Column, of_string: _ColumnTransform, of_number: _ColumnTransform
) -> Column:
    def mapped(token: Column) -> Column:
        cases = when(token.startswith('"'), of_string(token)).when(
            token.rlike(r"\A[0-9-]"), of_number(token)
        )
        return cases.otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), mapped), ""
    )


def canonicalize_json(text: Column) -> Column:
    """The canonical form of valid JSON without repeated keys.

    A variant sorts keys but rounds numbers. So numbers pass through it as strings marked ``n``, beside the real
    strings marked ``s``.
    """
    marked = _map_tokens(
        text,
        lambda token: concat(lit('"s'), substr(token, lit(2))),
        lambda token: concat(lit('"n'), _normalize_number(token), lit('"')),
    )
    return regexp_replace(
        to_json(try_parse_json(marked)),
        rf'"n([^"]*+)"|(")s({_JSON_STRING_PATTERN[1:]})',
        "$1$2$3",
    )


def comparable(value: Column) -> Column:
    """Text that two variants share if their values are equal, however their numbers were written.

    Numbers count as doubles, and their whole parts also exactly, up to 38 digits.
    """

    def by_value(token: Column) -> Column:
        return concat_ws(
            "~", token.try_cast("double") + 0.0, token.try_cast("decimal(38,0)")
        )

    return _map_tokens(to_json(value), lambda token: token, by_value)


def _count_outside_strings(text: Column, pattern: str) -> Column:
    return regexp_count(regexp_replace(text, _JSON_STRING_PATTERN, '"'), lit(pattern))


def has_duplicate_keys(text: Column, value: Column) -> Column:
    """Whether ``value``, parsed from ``text``, has lost a member. That happens only where the session allows it."""
    return _count_outside_strings(text, ":") > _count_outside_strings(
        to_json(value), ":"
    )


def has_infinite_numbers(text: Column, value: Column) -> Column:
    """Whether a number of ``text`` was too large for ``value``, which then prints it as a string."""
    may_be_large = text.rlike(r"[0-9](?:[eE]\+?[0-9]{3}|[0-9]{200})")
    return may_be_large & (
        _count_outside_strings(text, '"') < _count_outside_strings(to_json(value), '"')
    )
