"""Tolerant column rules for reading loosely typed save documents.

Saves are parsed once into a VARIANT column; every typed column is then
pulled out with one of these rules. All of them are built-in Spark
expressions (no Python UDF), so they stay inside whole-stage codegen.

Rules
-----
integer   integers as is; booleans 0/1; other numbers truncated toward zero;
          signed digit strings (outer white space ignored) parsed; anything
          else, a missing path, or a value outside the target range is NULL.
double    numbers, booleans and numeric strings; otherwise NULL.
timestamp numeric epoch seconds above 0 and below 253402300800, as UTC.
truthy    missing, null, false, 0, "", [] and {} are false; all else true.
text      strings as stored, other scalars as their JSON text.

A path into a section that is not a JSON object yields NULL, so a section
that arrives as ``[]`` or a scalar reads as empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound of valid epoch seconds: 10000-01-01T00:00:00Z.
MAX_EPOCH_SECONDS = 253402300800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v: Column | str, path: str, type_: str) -> Column:
    """``try_variant_get`` with a JSON path such as ``$.STATS.aggregate.wins``."""
    return F.try_variant_get(_col(v), path, type_)


# Characters stripped around numeric strings: everything a scripting
# language's str.strip() removes (ASCII and Unicode white space).
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_OUTER_WHITE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _stripped_text(v: Column | str, path: str) -> Column:
    return F.regexp_replace(vget(v, path, "string"), _OUTER_WHITE_SPACE, "")


def read_integers(v: Column | str, paths: Iterable[str]) -> Column:
    """The numbers at several paths such as ``$.STATS.aggregate.wins`` as one nested struct, read in one pass.

    Give it a column of its own, so that it is read once, and :func:`int_rule` its members (see :func:`member`)."""
    tree: dict = {}
    for path in paths:
        *above, last = path.split(".")[1:]
        node = tree
        for name in above:
            node = node.setdefault(name, {})
        node[last] = None

    def ddl(node: dict | None) -> str:
        return "bigint" if node is None else f"struct<{','.join(f'`{k}`:{ddl(x)}' for k, x in node.items())}>"

    return vget(v, "$", ddl(tree))


def member(numbers: Column, path: str) -> Column:
    """The number at ``path`` in the result of :func:`read_integers`."""
    for name in path.split(".")[1:]:
        numbers = numbers[name]
    return numbers


def int_rule(v: Column | str, path: str = "$", wide: bool = False, number: Column | None = None) -> Column:
    """Integer rule; ``wide`` selects a 64-bit result instead of 32-bit.

    ``number`` is the value at ``path`` as a 64-bit number, where it has been read already.

    Numbers, booleans and ASCII-padded digit strings convert directly; only
    when that gives NULL is the value re-read as text with Unicode white space
    stripped, so clean data never pays for the second look.
    """
    typ = "bigint" if wide else "int"
    text = _stripped_text(v, path)
    fallback = F.when(text.rlike(_SIGNED_DIGITS), text.try_cast(typ))
    return F.coalesce(vget(v, path, typ) if number is None else number.try_cast(typ), fallback)


def double_rule(v: Column | str, path: str = "$") -> Column:
    """Double rule: numbers, booleans and numeric strings (any outer white space)."""
    text = _stripped_text(v, path)
    fallback = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    return F.coalesce(vget(v, path, "double"), fallback)


def ts_rule(v: Column | str, path: str = "$") -> Column:
    """Epoch seconds to a UTC timestamp; zero, negatives, milliseconds and junk give NULL."""
    secs = double_rule(v, path)
    ok = (secs > 0) & (secs < F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_seconds(secs))


def text_rule(v: Column | str, path: str = "$") -> Column:
    """Text of a value: strings as stored, numbers and booleans as JSON text."""
    return vget(v, path, "string")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def json_text(v: Column | str, path: str = "$") -> Column:
    """Compact JSON text of the value at ``path`` (NULL when missing)."""
    return F.to_json(vget(v, path, "variant"))


def truthy(v: Column | str, path: str = "$") -> Column:
    """Truthiness of a JSON value, as a scripting language would judge it."""
    j = json_text(v, path)
    first = F.substring(j, 1, 1)
    is_number = first.rlike("^[-0-9]$")
    return (
        F.when(j.isNull() | j.isin("null", "false", '""', "[]", "{}"), F.lit(False))
        .when(is_number, F.coalesce(j.try_cast("double") != 0, F.lit(True)))
        .otherwise(F.lit(True))
    )


def is_json_string(v: Column | str) -> Column:
    """True when the variant holds a JSON string (not a number or container)."""
    return F.startswith(F.to_json(_col(v)), F.lit('"'))


def as_object(v: Column | str, path: str = "$") -> Column:
    """The JSON object at ``path`` as ``map<string,variant>``; NULL for non-objects."""
    return vget(v, path, "map<string,variant>")


def as_array(v: Column | str, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL for non-arrays."""
    return vget(v, path, "array<variant>")


def histogram(v: Column | str, path: str, size: int = 6) -> Column:
    """A fixed-length integer histogram: first ``size`` cells, bad or missing cells 0.

    Anything other than a JSON array gives ``size`` zeros.
    """
    arr = as_array(v, path)
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.coalesce(int_rule(F.get(arr, i), "$"), F.lit(0)),
    )
    return F.when(arr.isNotNull(), cells).otherwise(
        F.array_repeat(F.lit(0), size)
    )


def json_kind(text: Column | str) -> Column:
    """Top-level JSON type of valid JSON text, read from its first character.

    Only meaningful when the text is known to parse; the caller guards that.
    """
    first = F.substring(F.ltrim(_col(text), F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def is_empty_object_text(text: Column | str) -> Column:
    return _col(text).rlike(r"^\s*\{\s*\}\s*$")
