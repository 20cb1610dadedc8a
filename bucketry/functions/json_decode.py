"""Strict decoding of JSON event lines into typed columns.

A line is valid when, apart from surrounding spaces, tabs, CR or LF, it is
exactly one JSON object whose required members are present and of the right
JSON type. Invalid lines are dropped (or routed to quarantine with a reason),
never allowed to fail the job.

Parsing uses Spark's variant parser (``try_parse_json``), which is strict
JSON (no single quotes, trailing commas, comments, ``NaN``, leading zeros,
raw control characters or repeated keys) but stops after the first value and
ignores any text behind it. That tail is detected exactly without a second
parser: with string literals blanked out, a single object starts with ``{``,
ends with ``}``, and either has a bracket skeleton whose first bracket can
only close at the end, or holds exactly as many brackets as the parsed value
does when written back.

Member types are read from the variant with ``schema_of_variant``, so a
number is never silently turned into a string, and an integer written with a
fraction or exponent (``499.0``, ``1e3``) is told apart from ``499``.

The work is laid out as a chain of projections, each computing a column once
from the previous one. Conditional expressions do not share common
subexpressions, so nesting the parse inside each check would repeat it. The
split into valid and invalid lines is a filter inside an ``inline``
generator, which keeps the optimizer from pushing it below the projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.functions.event_time import parse_iso_utc

# JSON white space allowed around a line.
_SPACE_CHARS = " \t\r\n"
# A JSON string literal (unrolled loop, so long strings do not recurse).
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NOT_BRACKET = r"[^\[\]{}]"
# Bracket skeletons of objects nested at most three deep. For these the first
# bracket closes last, so nothing can follow the object; other shapes are
# checked against the parsed value written back. The repeats never give back
# what they matched, so a long array doesn't recurse.
_SHALLOW_OBJECT = r"^\{(?:\[\]|\{(?:\[\]|\{\})*+\}|\[(?:\[\]|\{\})*+\])*+\}\z"

INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647

#: Members each feed's events hold besides ``fired_ts``, with their JSON type.
FEED_MEMBERS = {
    "unique": {"user_id": "string"},
    "trends": {"tags": "string_array"},
    "revenue": {"tx_id": "string", "amount": "int"},
}

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _bracket_count(text: Column) -> Column:
    blanked = F.regexp_replace(text, _STRING_LITERAL, '""')
    return F.length(F.regexp_replace(blanked, _NOT_BRACKET, ""))


def _typed(kind: str, var: Column, vtype: Column) -> Column:
    if kind == "string":
        return F.when(vtype == "STRING", F.try_variant_get(var, "$", "string"))
    if kind == "int":
        value = F.try_variant_get(var, "$", "bigint")
        return F.when(vtype.isin(*_INT_KINDS) & value.between(INT_MIN, INT_MAX), value.cast("int"))
    if kind == "string_array":
        values = F.try_variant_get(var, "$", "array<string>")
        ok = vtype.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(values, lambda x: x.isNotNull())
        return F.when(ok, values)
    raise ValueError(kind)


def with_object(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed object, or null) and ``_problem`` (why it is not one, or null).

    ``_problem`` is ``blank``, ``not_json``, ``not_object`` or ``trailing_text``.
    """
    keep = [F.col(c) for c in lines.columns]
    text = lines.select(*keep, F.trim(F.col(line_col), F.lit(_SPACE_CHARS)).alias("_text"))
    parsed = text.select(
        *keep, "_text", F.try_parse_json("_text").alias("_v"),
        F.regexp_replace("_text", _STRING_LITERAL, '""').alias("_blank"),
    )
    skeleton = parsed.select(
        *keep, "_text", "_v", "_blank", F.regexp_replace("_blank", _NOT_BRACKET, "").alias("_brackets"),
    )
    single = F.col("_blank").endswith("}") & (
        F.col("_brackets").rlike(_SHALLOW_OBJECT)
        | (F.length("_brackets") == _bracket_count(F.to_json("_v")))
    )
    shape = skeleton.select(
        *keep, "_v",
        F.when(F.col(line_col).isNull() | (F.length("_text") == 0), F.lit("blank"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.col("_blank").startswith("{"), F.lit("not_object"))
        .when(~single, F.lit("trailing_text"))
        .alias("_problem"),
    )
    return shape.select(*keep, F.when(F.col("_problem").isNull(), F.col("_v")).alias("_v"), "_problem")


def with_decoding(lines: DataFrame, feed: str, line_col: str = "line") -> DataFrame:
    """Add the feed's typed columns and ``reason`` (null for a valid line).

    ``reason`` labels the first problem found: ``blank``, ``not_json``,
    ``not_object``, ``trailing_text``, ``<member>_missing`` or
    ``<member>_invalid``. Typed columns are null on invalid lines.
    """
    members = FEED_MEMBERS[feed]
    names = ["fired_ts", *members]
    keep = [F.col(c) for c in lines.columns]
    shape = with_object(lines, line_col)
    vars_ = shape.select(
        *keep, "_problem",
        *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_m_{n}") for n in names],
    )
    kinds = vars_.select(
        *keep, "_problem",
        *[F.col(f"_m_{n}") for n in names],
        *[F.schema_of_variant(f"_m_{n}").alias(f"_k_{n}") for n in names],
    )
    typed = kinds.select(
        *keep, "_problem", *[F.col(f"_m_{n}") for n in names],
        _typed("string", F.col("_m_fired_ts"), F.col("_k_fired_ts")).alias("_fired_text"),
        *[_typed(kind, F.col(f"_m_{n}"), F.col(f"_k_{n}")).alias(n) for n, kind in members.items()],
    )
    timed = typed.select(
        *keep, "_problem", *[F.col(f"_m_{n}") for n in names],
        parse_iso_utc(F.col("_fired_text")).alias("fired_ts"),
        *[F.col(n) for n in members],
    )
    reason = F.when(F.col("_problem").isNotNull(), F.col("_problem"))
    for n in names:
        reason = reason.when(F.col(f"_m_{n}").isNull(), F.lit(f"{n}_missing"))
        reason = reason.when(F.col(n).isNull(), F.lit(f"{n}_invalid"))
    return timed.select(*keep, *[F.col(n) for n in names], reason.alias("reason"))


def _split(decoded: DataFrame, front: list[str], fields: list[str], valid: bool) -> DataFrame:
    test = (lambda r: r["reason"].isNull()) if valid else (lambda r: r["reason"].isNotNull())
    packed = F.struct(*[F.col(c) for c in fields], F.col("reason"))
    out = decoded.select(*front, F.inline(F.filter(F.array(packed), test)))
    return out if not valid else out.drop("reason")


def decode_lines(lines: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Valid events of a line table: ``file_id, line_no, fired_ts`` and the feed's members.

    ``keep`` names extra input columns carried through after them (for
    example the file's ``modified_at``). Invalid lines give no row.
    """
    decoded = with_decoding(lines.select("file_id", "line_no", "line", *(keep or [])), feed)
    fields = ["fired_ts", *FEED_MEMBERS[feed], *(keep or [])]
    return _split(decoded, ["file_id", "line_no"], fields, valid=True)


def bad_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines that do not decode: ``file_id, line_no, line, reason``."""
    decoded = with_decoding(lines.select("file_id", "line_no", "line"), feed)
    return _split(decoded, ["file_id", "line_no"], ["line"], valid=False)
