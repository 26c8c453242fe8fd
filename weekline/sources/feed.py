"""The weekly indicator feed: its schema, landed JSON files and raw JSON lines.

Raw lines are validated by :func:`classify_line`, a small per-line helper that
runs inside an Arrow-batched pandas UDF. Spark's own JSON readers cannot tell a
JSON integer from ``1.0`` or from the text ``"1"``, reject the bare ``NaN`` token
the feed uses, and accept trailing garbage after an object, so the exact rules
need a real JSON parser. Everything after validation (winners per key, diffs,
upserts) is ordinary Spark.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekline.functions.text import normalized_names, strip_text, strip_unicode
from weekline.sinks.workspace import scratch_root

# The eleven fields of a feed record, in the order the stored table uses.
FEED_FIELDS = [
    "country",
    "country_code",
    "continent",
    "population",
    "indicator",
    "year_week",
    "source",
    "note",
    "weekly_count",
    "cumulative_count",
    "rate_14_day",
]
KEY_FIELDS = ["country", "year_week", "indicator"]
INTEGER_FIELDS = ("population", "weekly_count", "cumulative_count")
TEXT_FIELDS = ("continent", "country_code", "source", "note")
VALUE_FIELDS = [f for f in FEED_FIELDS if f not in KEY_FIELDS]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("year_week", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("weekly_count", T.LongType()),
        T.StructField("cumulative_count", T.LongType()),
        T.StructField("rate_14_day", T.DoubleType()),
    ]
)

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# What the text reader says about the block a line was read from.
BLOCK_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")

# Landed archive records: the feed's fields with their file and landing time.
ARCHIVE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField("feed_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

# The daily vaccination sheet, its date as text.
VACCINATION_SCHEMA = (
    "iso_code string, continent string, location string, date string, total_vaccinations long, "
    "people_vaccinated long, people_fully_vaccinated long, total_boosters long, daily_vaccinations long, population long"
)

# Reasons a raw line is set aside, in the order they are checked.
REASONS = ("malformed", "missing_key", "bad_week", "bad_type")

_WEEK_RE = re.compile(r"[0-9]{4}-[0-9]{2}")
_SHORT_WEEK_RE = re.compile(r"[0-9]{4}-[0-9]")
_DIGITS_RE = re.compile(r"-?[0-9]+")
_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def _only_nan(token: str) -> float:
    if token == "NaN":
        return math.nan
    raise ValueError(f"non-standard JSON constant {token}")


def parse_object(body: str | None):
    """Parse one JSON line; NaN is read as a number. None when it is not one object."""
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=_only_nan)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_storable(text: str) -> bool:
    """Whether a text can be written as UTF-8; an escaped half of a surrogate pair cannot."""
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return False
    return True


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and _INT64_MIN <= v <= _INT64_MAX


def classify_line(body: str | None) -> tuple:
    """Validate one raw feed line.

    Returns ``(reason, *fields)``: reason is None for a valid line, whose eleven
    fields follow (country as sent, NaN rate as None); otherwise the first failing
    check and eleven Nones.
    """
    return _classify(parse_object(body))


def _classify(obj: dict | None) -> tuple:
    empty = (None,) * len(FEED_FIELDS)
    if obj is None or not all(_is_storable(v) for v in map(obj.get, FEED_FIELDS) if isinstance(v, str)):
        return ("malformed",) + empty
    for k in KEY_FIELDS:
        if not isinstance(obj.get(k), str):
            return ("missing_key",) + empty
    if strip_text(obj["country"]) == "":
        return ("missing_key",) + empty
    if not _WEEK_RE.fullmatch(obj["year_week"]):
        return ("bad_week",) + empty
    for k in INTEGER_FIELDS:
        v = obj.get(k)
        if v is not None and not _is_int(v):
            return ("bad_type",) + empty
    rate = obj.get("rate_14_day")
    if rate is not None:
        if isinstance(rate, bool) or not isinstance(rate, (int, float)):
            return ("bad_type",) + empty
        try:
            rate = float(rate)
        except OverflowError:
            return ("bad_type",) + empty
        if math.isnan(rate):
            rate = None
    for k in TEXT_FIELDS:
        v = obj.get(k)
        if v is not None and not isinstance(v, str):
            return ("bad_type",) + empty
    values = {k: obj.get(k) for k in FEED_FIELDS}
    values["rate_14_day"] = rate
    return (None,) + tuple(values[k] for k in FEED_FIELDS)


def repair_record(obj: dict) -> dict:
    """A record with figures sent as text read as numbers and short week numbers padded.

    Only a text of digits, with or without a leading minus, that fits 64 bits is a number.
    """
    fixed = dict(obj)
    for k in INTEGER_FIELDS:
        v = obj.get(k)
        if isinstance(v, str) and _DIGITS_RE.fullmatch(v) and len(v.lstrip("-0")) < 20 and _is_int(int(v)):
            fixed[k] = int(v)
    week = obj.get("year_week")
    if isinstance(week, str) and _SHORT_WEEK_RE.fullmatch(week):
        fixed["year_week"] = f"{week[:5]}0{week[5:]}"
    return fixed


def recover_line(body: str | None) -> tuple:
    """Validate one raw feed line as sent and, if it fails, once repaired.

    Returns ``(sent_reason, reason, *fields)``. ``sent_reason`` is None for a line that needs
    no repair, ``reason`` for one that is valid in the end.
    """
    obj = parse_object(body)
    sent = _classify(obj)
    if sent[0] is None or obj is None:
        return (sent[0], *sent)
    return (sent[0], *_classify(repair_record(obj)))


def json_kind(v) -> str:
    """JSON value type as the field profile counts it."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "other"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    return "other"


_CHECK_SCHEMA = T.StructType([T.StructField("reason", T.StringType())] + FEED_SCHEMA.fields)
_INT_DTYPE_FIELDS = set(INTEGER_FIELDS)


_RECOVERY_SCHEMA = T.StructType([T.StructField("sent_reason", T.StringType())] + _CHECK_SCHEMA.fields)


@F.pandas_udf(_CHECK_SCHEMA)
def _check_lines(body: pd.Series) -> pd.DataFrame:
    return _typed([classify_line(b) for b in body], ["reason"] + FEED_FIELDS)


@F.pandas_udf(_RECOVERY_SCHEMA)
def _recover_lines(body: pd.Series) -> pd.DataFrame:
    return _typed([recover_line(b) for b in body], ["sent_reason", "reason"] + FEED_FIELDS)


def _typed(rows: list[tuple], cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=cols, dtype=object)
    for c in _INT_DTYPE_FIELDS:
        out[c] = pd.array(out[c].tolist(), dtype="Int64")
    out["rate_14_day"] = pd.array(out["rate_14_day"].tolist(), dtype="Float64")
    return out


_KINDS_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())])
)


@F.pandas_udf(_KINDS_SCHEMA)
def _field_kinds(body: pd.Series) -> pd.Series:
    out = []
    for b in body:
        obj = parse_object(b)
        out.append(None if obj is None else [(k.encode("utf-8", "replace").decode(), json_kind(v)) for k, v in obj.items()])
    return pd.Series(out, dtype=object)


def checked_lines(raw: DataFrame, body_col: str = "body") -> DataFrame:
    """Raw lines plus a ``check`` struct: reason (null when valid) and the parsed fields.

    The check counts as non-deterministic, so filters on its result stay above it and
    each line is parsed once.
    """
    return raw.withColumn("check", _check_lines.asNondeterministic()(F.col(body_col)))


def valid_lines(checked: DataFrame, strip_country: bool = False) -> DataFrame:
    """Valid lines of :func:`checked_lines`: feed_file, line_no and the eleven fields."""
    out = checked.where(F.col("check.reason").isNull()).select(
        "feed_file", "line_no", *[F.col(f"check.{f}").alias(f) for f in FEED_FIELDS]
    )
    if strip_country:
        out = out.withColumn("country", strip_unicode("country"))
    return out


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Invalid lines of :func:`checked_lines` with the first reason each one fails."""
    return checked.where(F.col("check.reason").isNotNull()).select(
        "feed_file", "line_no", "body", F.col("check.reason").alias("reason")
    )


def repaired_lines(raw: DataFrame) -> DataFrame:
    """Lines that fail validation as sent, plus a ``check`` struct that judges them once repaired."""
    checked = raw.withColumn("check", _recover_lines.asNondeterministic()(F.col("body")))
    return checked.where(F.col("check.sent_reason").isNotNull())


def number_lines(lines: DataFrame, base_path: str | None = None) -> DataFrame:
    """Number the lines of landed text files: feed_file, line_no from 1, body.

    ``lines`` has ``value``, ``file_path`` and ``file_block_start`` as Spark's text reader
    gives them, so several tasks can read one file. A line's number is its place in its
    block after the lines of the file's earlier blocks. The lines are stored once, because
    a second reading could cut the files into other blocks. ``feed_file`` is the file path,
    relative to ``base_path`` when given. A trailing newline does not make an empty last
    line, and an empty file has no lines.
    """
    scratch_root(lines.sparkSession)  # registers the shared checkpoint folder
    block = ["file_path", "file_block_start"]
    read = lines.select(*block, "value", F.monotonically_increasing_id().alias("at")).checkpoint()
    blocks = read.groupBy(*block).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*block, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    path = F.col("file_path")
    if base_path:
        # The metadata path is a full URI (file:/..., s3://...); the base may lack the scheme.
        prefix = base_path.split(":", 1)[1] if ":" in base_path.split("/", 1)[0] else base_path
        prefix = prefix.rstrip("/") + "/"
        path = F.when(F.instr(path, prefix) > 0, F.substring_index(path, prefix, -1)).otherwise(path)
    return read.join(blocks, block).select(
        path.alias("feed_file"),
        (F.col("at") + F.col("shift")).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("body"),
    )


def read_landed_lines(spark: SparkSession, paths: str | list[str], base_path: str | None = None) -> DataFrame:
    """Read landed JSON-lines files as raw lines (feed_file, line_no, body); large files split over tasks."""
    return number_lines(spark.read.text(paths, lineSep="\n").select("value", *BLOCK_COLUMNS), base_path)


def parse_feed_lines(raw: DataFrame) -> DataFrame:
    """Every valid raw line, with its file and line number; repeated lines stay."""
    return valid_lines(checked_lines(raw))


def quarantine_feed_lines(raw: DataFrame) -> DataFrame:
    """Every invalid raw line, unchanged, with the first failing check."""
    return rejected_lines(checked_lines(raw))


def raw_field_profile(raw: DataFrame) -> DataFrame:
    """How often each top-level field appears in parseable lines, by JSON value type."""
    kinds = raw.select(F.explode(_field_kinds(F.col("body"))).alias("fk")).select("fk.*")

    def n(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).cast("bigint").alias(f"n_{kind}")

    return kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("null"),
        n("string"),
        n("integer"),
        n("float"),
        n("other"),
    )


def scan_json(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType = FEED_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read landed feed documents (a JSON array of flat records per file).

    A multi-line document is not splittable, so parallelism comes from the number
    of files; JSON Lines files (``multi_line=False``) split freely. The schema is
    declared, never inferred, so a new file cannot change column types. A broken
    document fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .json(paths)
    )


def _typed_columns(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Text columns found by name and cast to the types of ``schema``."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    headers = dict(zip(normalized_names(df.columns), df.columns))
    missing = [f.name for f in fields if f.name not in headers]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")
    columns = []
    for f in fields:
        text = F.col(f"`{headers[f.name]}`")
        value = text.try_cast(f.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), text))
        columns.append(F.when(text.isNotNull() & value.isNull(), wrong.cast(f.dataType)).otherwise(value).alias(f.name))
    return df.select(*columns)


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | str | None = None,
    null_tokens: tuple[str, ...] = (),
    text_only: bool = False,
) -> DataFrame:
    """Read a CSV with a header. Types come from ``schema`` or, if omitted, inference;
    ``text_only`` reads every cell as text.

    Columns of ``schema`` are found by their normalised header, in any order; further ones are
    left out. A missing column or a cell that does not fit its type fails.

    Doubled quotes inside quoted cells are unescaped. Text listed in
    ``null_tokens`` (for example ``NA``) is read as null; by default none is,
    because ``NA`` can be a real code.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
    df = reader.option("inferSchema", schema is None and not text_only).csv(paths)
    if schema is not None:
        df = _typed_columns(df, schema)
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    for token in null_tokens if text_columns else ():
        df = df.replace(token, None, subset=text_columns)
    return df
