"""Parse delivered CSV files, stored as one row per line, into typed rows.

Delivered files arrive as ``(file_name, line_no, line)`` rows.  Line 1 of
each file is its header, and fields bind to columns by header name, not by
position, because column order differs between deliveries.  Parsing runs
line by line on the executors with built-in expressions: a regular
expression validates and splits the quoted CSV fields, and each file's
header array, one row per file, is broadcast to its lines.

Lines that cannot be read are quarantined with a reason instead of
failing the job or being dropped silently: a line with unbalanced quotes
(``malformed``), with more or fewer fields than its header
(``field_count``), in a file whose header lacks a column
(``missing_column``), with a field that fails its type (``bad_<column>``)
or with a missing required field (``null_<column>``).  Blank lines are
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailbank import schemas
from retailbank.session import pin

# Field texts read as missing values: the default missing-value markers of
# the pandas CSV reader the bank's files were produced for.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# One CSV field: double-quoted with inner quotes doubled, or plain text without quotes or commas.
# Possessive, so that a long field needs no backtracking and no deep call stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"
# Applied to the line with a comma in front, so that every match takes a character, empty fields included.
_FIELDS = f",({_FIELD})"

# A record of a whole file, up to a line break outside quotes.  A quote never closed takes the rest of the file.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+|\z)'
_CELL = rf'(?:{_QUOTED}|[^",\r\n][^,\r\n]*+|)'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r\n|\r|\n|\z)"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Whole cents: a third decimal other than 0 would be lost.
_PLAIN_AMOUNT = r"^-?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

QUARANTINE = "file_name string, line_no bigint, reason string, line string"


@dataclass
class Parsed:
    """Every non-blank line with its typed fields and, if unreadable, a reason."""

    checked: DataFrame
    columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """Typed rows of the readable lines, with ``file_name`` and ``line_no``."""
        return self.checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *self.columns)

    @property
    def quarantine(self) -> DataFrame:
        """Unreadable lines: ``file_name``, ``line_no``, ``reason`` and the line."""
        return self.checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")

    def pinned(self) -> "Parsed":
        """The same result materialised once in the checkpoint folder.

        Jobs that use the parsed lines several times (counts, loads,
        quarantine) read the pinned copy instead of parsing again, and the
        optimiser works on a short plan.
        """
        return Parsed(pin(self.checked), self.columns)


def _null_if_token(text: Column) -> Column:
    return F.when(text.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def _typed(text: Column, dtype: T.DataType, plain_amount: bool = False) -> tuple[Column, Column]:
    """The typed value of a field text, and a condition that is true when it fails."""
    present = text.isNotNull()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(text.rlike(_PLAIN_AMOUNT if plain_amount else _DECIMAL), text.try_cast(dtype))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif isinstance(dtype, T.DateType):
        value = F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    else:
        value = text
    return value.cast(dtype), present & value.isNull()


def parse_lines(
    lines: DataFrame,
    columns: T.StructType,
    required: list[str],
    plain_amount: bool = False,
) -> Parsed:
    """Parse landed CSV lines of one file kind into ``columns``.

    ``lines`` holds ``file_name``, ``line_no`` and ``line`` for the files to
    parse; ``columns`` lists the expected fields under their lower-cased
    header names with their types; ``required`` fields may not be missing.
    A trailing carriage return is dropped from every line.
    """
    clean = lines.select(
        "file_name", "line_no", F.regexp_replace(F.col("line"), "\r$", "").alias("line")
    )
    headers = clean.filter(F.col("line_no") == 1).select("file_name", _header_names(F.col("line")).alias("_header"))
    body = clean.filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")).join(headers, "file_name", "left")
    return _parse_records(body, columns, required, plain_amount)


def _header_names(line: Column) -> Column:
    """Lower-cased column names of a header line."""
    names = F.split(F.regexp_replace(line, "^\ufeff", ""), ",")
    return F.transform(names, lambda h: F.lower(F.trim(F.regexp_replace(h, '"', ""))))


def split_records(text: str) -> Column:
    """The records of a text that starts outside quotes, without those of only spaces and tabs."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r.rlike("[^ \t]"))


def parse_records(records: DataFrame, columns: T.StructType, required: list[str]) -> Parsed:
    """Type whole records (``file_name``, ``line_no``, ``line``), of which number 0 is its file's header."""
    headers = records.where("line_no = 0").select("file_name", _header_names(F.col("line")).alias("_header"))
    return _parse_records(records.where("line_no > 0").join(headers, "file_name"), columns, required)


def _parse_records(body: DataFrame, columns: T.StructType, required: list[str], plain_amount: bool = False) -> Parsed:
    """Type the records in ``line``, each with its file's column names in ``_header``."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELDS), 1)
    split = body.select(
        "file_name",
        "line_no",
        "line",
        "_header",
        F.col("line").rlike(_LINE).alias("_well_formed"),
        fields.alias("_raw"),
    )
    names = [f.name for f in columns.fields]
    # Stage 1: each expected column's position in its file's header.
    located = split.select(
        "*", *[F.array_position(F.col("_header"), n).cast("int").alias(f"_pos_{n}") for n in names]
    )
    # Stage 2: every field unquoted, with missing-value markers as null, once per line.
    cleaned = located.withColumn(
        "_fields",
        F.transform(
            F.col("_raw"),
            lambda raw: _null_if_token(
                F.when(
                    raw.startswith('"'),
                    F.regexp_replace(F.regexp_replace(raw, '^"|"$', ""), '""', '"'),
                ).otherwise(raw)
            ),
        ),
    )
    texts = [
        F.try_element_at(F.col("_fields"), F.greatest(F.col(f"_pos_{n}"), F.lit(1))).alias(f"_t_{n}") for n in names
    ]
    with_text = cleaned.select("*", *texts)
    # Stage 3: typed values and a failure flag per field.
    typed_cols = []
    for f in columns.fields:
        value, failed = _typed(F.col(f"_t_{f.name}"), f.dataType, plain_amount and f.name == "amount")
        typed_cols += [value.alias(f.name), failed.alias(f"_bad_{f.name}")]
    with_types = with_text.select("file_name", "line_no", "line", "_header", "_well_formed", "_raw",
                                  *[f"_pos_{n}" for n in names], *typed_cols)
    missing_column = F.lit(False)
    for n in names:
        missing_column = missing_column | (F.col(f"_pos_{n}") == 0)
    checks = [
        ("no_header", F.col("_header").isNull()),
        ("malformed", ~F.col("_well_formed")),
        ("field_count", F.size("_raw") != F.size("_header")),
        ("missing_column", missing_column),
        *[(f"bad_{n}", F.col(f"_bad_{n}")) for n in names],
        *[(f"null_{n}", F.col(n).isNull()) for n in required],
    ]
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks])
    checked = with_types.select("file_name", "line_no", "line", reason.alias("reason"), *names)
    return Parsed(checked, names)


def customer_lines(lines: DataFrame) -> Parsed:
    """Customer rows from landed files whose name starts with ``customers``.

    Ids are bigint, age and score int, money decimal(12,2), the risk score
    decimal(5,2), flags ``True``/``False`` in any case and dates ISO; text
    is kept exactly.  A line without a customer id is quarantined.
    """
    return parse_lines(
        lines.filter(F.col("file_name").startswith("customers")),
        schemas.CUSTOMER_CSV,
        required=["customer_id"],
    )


def transaction_lines(lines: DataFrame) -> Parsed:
    """Feed rows from landed files whose name starts with ``transactions``.

    A re-sent file is parsed as its own file.  Amounts must be plain
    digits with an optional minus and decimal point, and no fractions of a
    cent; a line without an id, a date or an amount is quarantined.
    """
    return parse_lines(
        lines.filter(F.col("file_name").startswith("transactions")),
        schemas.TRANSACTION_CSV,
        required=["transaction_id", "customer_id", "txn_date", "amount"],
        plain_amount=True,
    )


def customer_files(files: DataFrame) -> Parsed:
    """Customer rows of whole files, given as ``file_name`` and ``content``.

    Quoted fields may hold line breaks, which are kept.  ``line_no`` counts
    the records after the header from 1, without those that hold only spaces
    and tabs.  Typing and quarantine follow :func:`customer_lines`; a quote
    that is never closed makes the rest of its file one ``malformed`` record.
    A null or empty file has no records.

    Each file is cut into records by the task that reads it.  The records are
    then spread over all tasks, so that one large file is not typed by one.
    """
    records = files.select("file_name", split_records("content").alias("_records"))
    # The names are found before the records become rows; otherwise each of these rows would hold its whole file.
    named = records.select("file_name", _header_names(F.try_element_at("_records", F.lit(1))).alias("_header"), "_records")
    # The outer form keeps Spark from cutting the files once more to drop those without records.
    body = named.select("file_name", "_header", F.posexplode_outer("_records").alias("line_no", "line")).where("line_no > 0")
    spread = body.withColumn("line_no", F.col("line_no").cast("long")).repartition("file_name", "line_no")
    return _parse_records(spread, schemas.CUSTOMER_CSV, required=["customer_id"])
