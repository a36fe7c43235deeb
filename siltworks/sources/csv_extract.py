"""Read CSV files with headers, keeping all fields as strings to preserve ``0450`` and ``NA``.

Spark's built-in reader processes each multiline CSV file in a single task, and alters quoted line
breaks if records end in CRLF. This reader scans each file as lines in parallel splits, then
reassembles the lines into records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.text import empty_to_null
from siltworks.scratch import spool
from siltworks.sources.catalog import source_file_path

MAX_RECORD_BYTES = 64 * 1024 * 1024

# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_SPLIT_KEY_COLUMNS = ("csv_path", "split")


@dataclass(frozen=True)
class CsvExtract:
    """Parsed ``records`` with the header's column names, and rejected ``overlong`` records."""

    records: DataFrame
    overlong: DataFrame


def read_csv_extract(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> CsvExtract:
    """Read the CSV files at ``path``, which must all have the same header.

    Records end in LF or CRLF. Quoted fields may contain commas, line breaks and doubled quotes.
    Empty fields are null, empty records are skipped and short ones are padded with nulls. Records
    with more fields than the header are returned separately, as ``csv_path`` and ``record_text``.

    An unclosed quote fails the job because it would consume all subsequent records. A record that
    spans splits and exceeds ``max_record_bytes`` also fails the job.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        source_file_path().alias("csv_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    records = _assemble_records(_with_quote_states(lines), max_record_bytes)
    text = F.regexp_replace("text", r"\r\z", "")
    parsed = spool(
        records.withColumns({"text": text, "fields": _parse_fields(text)}).filter(
            "text <> ''"
        )
    )

    headers = parsed.filter("is_header").select("fields").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the CSV files at {path} must have one header, not {headers}")
    names = [name or f"_c{index}" for index, name in enumerate(headers[0].fields)]
    data_rows = parsed.filter("NOT is_header")
    is_overlong = F.size("fields") > len(names)
    columns = [F.get("fields", index).alias(name) for index, name in enumerate(names)]
    return CsvExtract(
        records=data_rows.filter(~is_overlong).select(*columns),
        overlong=data_rows.filter(is_overlong).selectExpr(
            "csv_path", "text AS record_text"
        ),
    )


def _parse_fields(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        content, suffix = (
            F.regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', n)
            for n in (1, 2)
        )
        unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.transform(fields, parse_field)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside a quoted field (``is_open``) or start the header (``is_header``).

    Each line either resets the quote state to a fixed value, preserves it or toggles it. The
    current state is therefore the state at the last reset, inverted once per toggle since then.
    This is computed within each split and combined with summaries of the preceding splits.
    """
    text = F.col("text")
    from_outside = text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
    from_inside = F.concat(F.lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
    transitions = lines.withColumns(
        {"from_outside": from_outside, "from_inside": from_inside}
    )
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("line")
    has_text = ~text.isin("", "\r")
    toggle_count = F.count_if(F.expr("from_outside > from_inside")).over(split_window)
    with_counts = transitions.withColumns(
        {"flips": toggle_count, "texts": F.count_if(has_text).over(split_window)}
    )
    # ``base`` includes the toggle count at the reset, so a later state is (base + flips) % 2.
    base = F.expr("if(from_outside = from_inside, from_outside + flips, NULL)")
    with_base = with_counts.withColumn(
        "base", F.last(base, ignorenulls=True).over(split_window)
    )

    prior_splits = Window.partitionBy("csv_path").orderBy("split")
    prior_splits = prior_splits.rowsBetween(Window.unboundedPreceding, -1)
    prior_toggle_count = F.coalesce(F.sum("flips").over(prior_splits), F.lit(0))
    prior_base = F.last(F.expr("base + flips_before"), ignorenulls=True).over(
        prior_splits
    )
    initial_states = (
        with_base.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(
            *(F.max_by(name, "line").alias(name) for name in ("flips", "texts", "base"))
        )
        .withColumn("flips_before", prior_toggle_count)
        .select(
            *_SPLIT_KEY_COLUMNS,
            (F.coalesce(prior_base, F.lit(0)) + F.col("flips_before")).alias("start"),
            F.coalesce(F.sum("texts").over(prior_splits), F.lit(0)).alias(
                "texts_before"
            ),
        )
    )
    return with_base.join(initial_states, list(_SPLIT_KEY_COLUMNS)).withColumns(
        {
            "starts_open": F.expr("start % 2 = 1"),
            "is_open": F.expr("(coalesce(base, start) + flips) % 2 = 1"),
            "is_header": has_text & F.expr("texts_before + texts = 1"),
        }
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate each record's lines within a split, then merge fragments across splits."""

    def build_record_aggs(order_by: str) -> list[Column]:
        sorted_parts = F.sort_array(F.collect_list(F.struct(order_by, "text")))
        return [
            F.array_join(sorted_parts["text"], "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
            F.bool_and("is_open").alias("is_open"),
        ]

    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("line")
    is_record_start = ~F.coalesce(F.lag("is_open").over(split_window), "starts_open")
    numbered = lines.withColumn(
        "record", F.count_if(is_record_start).over(split_window)
    )
    parts = spool(
        numbered.groupBy(*_SPLIT_KEY_COLUMNS, "record").agg(*build_record_aggs("line"))
    )

    is_complete = F.expr("record > 0 AND NOT is_open")
    file_window = Window.partitionBy("csv_path").orderBy("split", "record")
    fragments = parts.filter(~is_complete).withColumn(
        "record", F.count_if(F.col("record") > 0).over(file_window)
    )
    record_window = Window.partitionBy("csv_path", "record")
    within_limit = F.sum(F.octet_length("text")).over(record_window) <= max_record_bytes
    checked = fragments.withColumn(
        "is_sound", within_limit & ~F.bool_and("is_open").over(record_window)
    )
    quote_error = F.raise_error(
        F.concat(F.lit("a quoted CSV field is not closed in "), "csv_path")
    )
    valid_fragments = checked.filter(
        F.when(F.col("is_sound"), True).otherwise(quote_error)
    )
    reassembled = valid_fragments.groupBy("csv_path", "record").agg(
        *build_record_aggs("split")
    )
    columns = ("csv_path", "is_header", "text")
    return (
        parts.filter(is_complete).select(*columns).union(reassembled.select(*columns))
    )
