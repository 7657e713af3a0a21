"""File sources and sinks: Parquet, ORC, CSV, JSON lines and plain text.

Reads are lazy and distributed; writes run from the executors, one file per
task, never through the driver. Text formats are set up so a round trip
keeps microseconds, ``timestamp_ntz`` wall-clock values, decimals, NULLs
(distinct from empty strings), surrounding spaces, quotes and line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fareline.functions.names import column

# Text formats: microsecond times in both directions.
TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# CSV with commas and double quotes, which are doubled inside quoted values. Spaces are kept on both sides; a NULL is an empty
# unquoted field and an empty string is a quoted "".
CSV_WRITE = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    **TIME_FORMATS,
}
# On read, an unquoted empty field is NULL and a quoted "" the empty string:
# Spark maps a field to NULL when it equals ``nullValue``, so ``nullValue`` is
# set to a control-character marker that text exports do not contain, which
# leaves only the unquoted empty field (the parser's own NULL) as NULL.
CSV_NULL_MARKER = "\u0000\u0001"
CSV_READ = {
    "header": "true",
    "nullValue": CSV_NULL_MARKER,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
    **TIME_FORMATS,
}
# Characters that would end a line or be taken for an escape, and what stands for them in CSV.
CSV_ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}
JSON_OPTIONS = {"encoding": "UTF-8", **TIME_FORMATS}

FORMAT_ALIASES = {"txt": "text", "jsonl": "json"}


def _format(fmt: str) -> str:
    return FORMAT_ALIASES.get(fmt.lower(), fmt.lower())


def _default_read_options(fmt: str) -> dict[str, str]:
    return {"csv": CSV_READ, "json": JSON_OPTIONS}.get(fmt, {})


def _default_write_options(fmt: str) -> dict[str, str]:
    return {"csv": CSV_WRITE, "json": JSON_OPTIONS}.get(fmt, {})


def _spans_lines(fmt: str, options: Mapping[str, str] | None) -> bool:
    """Whether CSV values hold their line breaks as they are; Spark then reads each file in one task."""
    return fmt == "csv" and str((options or {}).get("multiLine", "false")).lower() == "true"


def _escaped(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace each first string by its second in all text columns, pair by pair."""

    def replaced(name: str) -> Column:
        value = column(name)
        for old, new in pairs:
            value = F.replace(value, F.lit(old), F.lit(new))
        return value.alias(name)

    return df.select(*[replaced(f.name) if isinstance(f.dataType, StringType) else column(f.name) for f in df.schema])


def read(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in ``fmt`` (parquet, orc, csv, json, text; ``txt`` means text).

    Pass ``schema`` for text formats: it avoids a pass over the data to infer
    types and keeps every value as declared. Options given override the
    round-trip defaults above.

    CSV written by :func:`write` has one row per line, so large files are read
    in many tasks. Files from elsewhere whose quoted values span lines, or hold
    backslashes of their own, need ``options={"multiLine": "true"}``.
    """
    fmt = _format(fmt)
    given = {**_default_read_options(fmt), **(options or {})}
    if _spans_lines(fmt, options):
        given.pop("lineSep", None)
    reader = spark.read.format(fmt).options(**given)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if fmt == "csv" and not _spans_lines(fmt, options):
        df = _escaped(df, [(new, old) for old, new in reversed(CSV_ESCAPES.items())])
    return df


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.<fmt>``."""
    return read(spark, f"{folder.rstrip('/')}/{name}.{fmt}", fmt)


def read_many(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", **kwargs
) -> dict[str, DataFrame]:
    """Open several named datasets at once, ``{name: path}`` to ``{name: DataFrame}``.

    A path that does not exist fails the call when its DataFrame is built;
    nothing is skipped silently.
    """
    return {name: read(spark, path, fmt, **kwargs) for name, path in paths.items()}


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to the folder ``path`` from the executors.

    ``mode`` is Spark's save mode: by default an existing folder is an error;
    ``overwrite`` replaces it, ``append`` adds files, ``ignore`` keeps it.
    CSV keeps one row per line: line breaks in values are written as ``\\n`` and
    ``\\r``, backslashes as ``\\s``. With the option ``multiLine`` they stay as they are.
    """
    fmt = _format(fmt)
    if fmt == "csv" and not _spans_lines(fmt, options):
        df = _escaped(df, list(CSV_ESCAPES.items()))
    writer = df.write.format(fmt).mode(mode).options(**{**_default_write_options(fmt), **(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_many(
    tables: Mapping[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    expected: Sequence[str] | None = None,
    **kwargs,
) -> dict[str, str]:
    """Write each named table to ``<root>/<name>``; return ``{name: path}``.

    With ``expected``, the names must match it exactly: a surplus or missing
    name raises before anything is written.
    """
    if expected is not None and set(expected) != set(tables):
        raise ValueError(
            f"tables {sorted(tables)} do not match the expected names {sorted(expected)}"
        )
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write(df, path, fmt, mode, **kwargs)
        paths[name] = path
    return paths
