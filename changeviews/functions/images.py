"""Validate and type the JSON row images of change records, JVM-side.

An image is parsed once into a VARIANT (``try_parse_json``). A VARIANT keeps what
``from_json`` loses: a JSON ``null`` differs from an absent field, a quoted number
is a STRING, a fraction is a DECIMAL or DOUBLE, and integers stay exact to 64 bits.
That is what lets invalid records be classified instead of silently nulled.

Parsing is staged so that every value is computed once per row: one projection
parses, the next extracts each field once, the next classifies and types the
fields, and the verdict only references those columns. ``split_checked`` then
separates good and bad rows with a generator rather than a filter, so the
optimizer cannot copy the parse into a pushed-down predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.tables import TABLES

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Reasons for rejecting an image, in order of precedence.
REASONS = ("malformed", "missing", "null", "type")

# Every column of any table, with its kind; a column name has one kind everywhere.
FIELDS: dict[str, str] = {c: k for spec in TABLES.values() for c, k in spec.columns}
SQL_TYPES = {"long": "bigint", "int": "int", "string": "string"}


def _raw(prefix: str, c: str) -> str:
    return f"_{prefix}raw_{c}"


def _shape(prefix: str, c: str) -> str:
    return f"_{prefix}shape_{c}"


def typed(prefix: str, c: str) -> str:
    """Column holding field ``c`` of image ``prefix`` in its declared type."""
    return f"_{prefix}val_{c}"


def _in_array(text: Column) -> Column:
    """``text`` parsed as the content of an array: the parser stops after the first
    value, so on its own it would accept anything that follows an object."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _one_object(text: Column, parsed: Column) -> Column:
    """True if ``text`` is one JSON object with nothing but white space around it.

    A text that closes the array itself is parsed again as a field's value, where
    the same bracket is an error."""
    closes_array = text.rlike(r"\}\s*\]")
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return (
        parsed.isNotNull()
        & F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
        & F.variant_get(parsed, "$[1]", "variant").isNull()
        & (~closes_array | as_field.isNotNull())
    )


def with_checked_images(df: DataFrame, images: dict[str, str], optional: dict[str, str] | None = None) -> DataFrame:
    """Add, for each ``prefix -> text column`` in ``images``: the image's problem
    for the record's table (``_{prefix}problem``, null when valid) and every
    field in its declared type (``typed(prefix, c)``). Needs a ``tbl`` column.

    ``optional`` names extra fields (name -> kind) to extract without checking;
    they are null where absent or of another kind."""
    keep = [F.col(c) for c in df.columns]
    extra = dict(optional or {})
    parsed = df.select(*keep, *[_in_array(F.col(t)).alias(f"_{p}v") for p, t in images.items()])
    fields = parsed.select(
        *keep,
        *[F.col(f"_{p}v") for p in images],
        *[_one_object(F.col(images[p]), F.col(f"_{p}v")).alias(f"_{p}object") for p in images],
        *[F.variant_get(F.col(f"_{p}v"), f"$[0].{c}", "variant").alias(_raw(p, c)) for p in images for c in FIELDS],
        *[F.try_variant_get(F.col(f"_{p}v"), f"$[0].{c}", SQL_TYPES[k]).alias(typed(p, c))
          for p in images for c, k in extra.items()],
    )
    shaped = fields.select(
        *keep,
        *[F.col(f"_{p}object") for p in images],
        *[F.col(_raw(p, c)) for p in images for c in FIELDS],
        *[F.col(typed(p, c)) for p in images for c in extra],
        *[F.schema_of_variant(F.col(_raw(p, c))).alias(_shape(p, c)) for p in images for c in FIELDS],
        *[F.try_variant_get(F.col(_raw(p, c)), "$", SQL_TYPES[k]).alias(typed(p, c))
          for p in images for c, k in FIELDS.items()],
    )
    out = [*keep, *[F.col(typed(p, c)) for p in images for c in [*FIELDS, *extra]]]
    for p in images:
        out.append(_problem_by_table(p).alias(f"_{p}problem"))
    return shaped.select(*out)


def _wrong_kind(p: str, c: str, kind: str) -> Column:
    shape = F.col(_shape(p, c))
    if kind == "string":
        return shape != F.lit("STRING")
    if kind == "long":
        return shape != F.lit("BIGINT")
    value = F.col(typed(p, c))
    return (shape != F.lit("BIGINT")) | value.isNull()


def _image_problem(p: str, table: str) -> Column:
    spec = TABLES[table]
    is_object = F.col(f"_{p}object")
    missing = F.lit(False)
    nulls = F.lit(False)
    wrong = F.lit(False)
    for c, kind in spec.columns:
        raw = F.col(_raw(p, c))
        missing = missing | raw.isNull()
        nulls = nulls | F.is_variant_null(raw)
        wrong = wrong | _wrong_kind(p, c, kind)
    return (
        F.when(~is_object, F.lit("malformed"))
        .when(missing, F.lit("missing"))
        .when(nulls, F.lit("null"))
        .when(wrong, F.lit("type"))
    )


def _problem_by_table(p: str) -> Column:
    out = None
    for name in TABLES:
        cond = F.col("tbl") == name
        out = F.when(cond, _image_problem(p, name)) if out is None else out.when(cond, _image_problem(p, name))
    return out


def split_checked(df: DataFrame, keep_valid: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``keep_valid`` holds, projected to ``columns`` (aliased).

    Runs as one generator over a one-element array, so the condition is
    evaluated on the already computed columns and never pushed below them.
    """
    row = F.struct(*columns)
    return df.select(F.inline(F.filter(F.array(row), lambda _: keep_valid)))
