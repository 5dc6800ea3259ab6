"""Parse and validate landed files, provided as DataFrames of text lines.

Empty lines are skipped. A delivery's first non-empty line is its header and the rest are data lines. Lines are split on
every comma, with no quoting or trimming. Fields are resolved by exact header name, so column order doesn't matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, first_match, is_true, alias_columns
from celltide.functions.fields import EXPECTED_TYPES, PARSERS, is_activity_file
from celltide.functions.text import concat_text
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize
from celltide.schemas import DELIVERY_KEY, RAW_COLUMNS, RAW_MEASURES, REQUIRED_HEADERS

# Validation messages written to the audit log.
MISSING_COLUMNS = "Missing required column(s): "
NO_ROWS = "File contains zero rows"
BAD_DATETIMES = "Malformed or missing datetime value(s): "
BAD_NUMBERS = "Invalid numeric value(s) in {}: "
NEGATIVE_NUMBERS = "Negative activity value(s) in {}: "
PASSED = "All validation checks passed"

# Line-level errors that invalidate a delivery, in check order. Maps each error count column to its message.
LINE_ERRORS = {"bad_datetimes": BAD_DATETIMES} | {
    f"{error_type}_{measure}": template.format(measure)
    for measure in RAW_MEASURES
    for error_type, template in (("bad", BAD_NUMBERS), ("negative", NEGATIVE_NUMBERS))
}

# The header is almost always within this many lines of the start of the file.
_HEADER_SCAN_LINES = 8


def extract_delivery_headers(lines: DataFrame) -> DataFrame:
    """Return one materialized row per delivery with its `header` array (empty if missing) and line number `header_no`.

    Also includes `line_count` and `last_line_no`. Headers beyond `_HEADER_SCAN_LINES` are looked up by line number.
    """
    summaries = materialize(summarize_deliveries(lines))
    unresolved = summaries.filter(F.isnotnull("header_no") & F.isnull("header_text"))
    if not unresolved.isEmpty():
        join_keys = [*DELIVERY_KEY, "header_no"]
        header_lines = lookup_join(
            lines.withColumnRenamed("line_no", "header_no"),
            unresolved.select(join_keys),
            join_keys,
            "header_no",
        )
        resolved = summaries.join(header_lines, join_keys, "left").withColumn(
            "header_text", F.coalesce("header_text", "line_text")
        )
        summaries = materialize(resolved.select(summaries.columns))
    return summaries.withColumn(
        "header", F.coalesce(F.split("header_text", ","), F.array())
    ).drop("header_text")


def summarize_deliveries(lines: DataFrame) -> DataFrame:
    """Compute each delivery's line counts, header line number and, if within `_HEADER_SCAN_LINES`, header text.

    The text of the leading lines is used as a grouping key, so lines are counted by hash aggregation without a sort.
    """
    header_candidate = F.when(
        F.col("line_no").between(0, _HEADER_SCAN_LINES), F.col("line_text")
    )
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    return (
        lines.groupBy(*DELIVERY_KEY, header_candidate.alias("text"))
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                last_line_no=F.max("line_no"),
                header_no=F.min(non_empty_line_no),
            )
        )
        .groupBy(DELIVERY_KEY)
        .agg(
            *alias_columns(
                line_count=F.sum("line_count"),
                last_line_no=F.max("last_line_no"),
                header_no=F.min("header_no"),
                header_text=F.min_by("text", "header_no"),
            )
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into the fixed raw schema. Missing, empty or malformed fields become null."""
    return _parse_required_columns(lines, extract_delivery_headers(lines)).select(
        *DELIVERY_KEY, "line_no", *RAW_COLUMNS
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the lines of the deliveries in `headers` and add a 0/1 flag for each of the `LINE_ERRORS`."""
    error_conditions = {"bad_datetimes": F.isnull("datetime")}
    for measure in RAW_MEASURES:
        error_conditions[f"bad_{measure}"] = F.isnotnull(f"{measure}_text") & F.isnull(
            measure
        )
        error_conditions[f"negative_{measure}"] = is_true(F.col(measure) < 0)
    flags = [
        condition.cast("int").alias(name)
        for name, condition in error_conditions.items()
    ]
    return _parse_required_columns(lines, headers).select(
        *DELIVERY_KEY, "line_no", *RAW_COLUMNS, *flags
    )


def as_raw_activity(lines: DataFrame) -> DataFrame:
    """Parse data lines into the schema of the `raw_activity` table."""
    return parse_lines(lines).select(
        *RAW_COLUMNS, F.col("file_name").alias("source_file")
    )


def validate_deliveries(headers: DataFrame, error_counts: DataFrame) -> DataFrame:
    """Add each delivery's validation result to `headers`: `status`, `row_count` and the first error as `reason`.

    Each row of `error_counts` holds the `LINE_ERRORS` counts for `record_count` lines. Empty measures are allowed.
    Cells and countries are not validated here; cleaning quarantines invalid rows individually.
    """
    totals = error_counts.groupBy(DELIVERY_KEY).agg(
        *[F.sum(name).alias(name) for name in ["record_count", *LINE_ERRORS]]
    )
    missing_headers = F.array_except(F.lit(REQUIRED_HEADERS), "header")
    reason = first_match(
        [
            (
                F.array_size(missing_headers) > 0,
                concat_text(MISSING_COLUMNS, F.array_join(missing_headers, ", ")),
            ),
            (F.isnull("record_count"), NO_ROWS),
            *[
                (F.col(name) > 0, concat_text(message, F.col(name)))
                for name, message in LINE_ERRORS.items()
            ],
        ],
        PASSED,
    )
    return (
        headers.join(totals, DELIVERY_KEY, "left")
        .withColumn("reason", reason)
        .select(
            *headers.columns,
            F.when(F.col("reason") == PASSED, "VALID")
            .otherwise("INVALID")
            .alias("status"),
            count_or_zero("record_count").alias("row_count"),
            "reason",
        )
    )


def with_newly_routed(
    validation_results: DataFrame, ingestion_log: DataFrame
) -> DataFrame:
    """Flag the first delivery of each file name to reach its zone. Routed files are never overwritten."""
    logged = ingestion_log.select(
        "status", *alias_columns(file_name="filename", logged=F.lit(True))
    ).distinct()
    is_earliest = F.col("drop_date") == F.min("drop_date").over(
        W.partitionBy("file_name", "status")
    )
    return (
        validation_results.join(logged, ["file_name", "status"], "left")
        .withColumn("newly_routed", is_earliest & F.isnull("logged"))
        .drop("logged")
    )


def validate_delivery_ranges(
    lines: DataFrame, headers: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count each delivery's lines that have a future date, a null cell id, or a cell id not found in `cells`."""
    is_future = F.to_date("datetime") > F.col("drop_date")
    cell_counts = (
        _parse_required_columns(lines, headers)
        .groupBy(*DELIVERY_KEY, F.col("cellid").alias("grid_id"))
        .agg(*alias_columns(lines=F.count("*"), future=F.count_if(is_future)))
        .join(cells.select("grid_id", F.lit(True).alias("mapped")), "grid_id", "left")
    )
    counts = {
        "data_lines": F.sum("lines"),
        "future_lines": F.sum("future"),
        "bad_cell_lines": F.sum(F.when(F.isnull("grid_id"), F.col("lines"))),
        "unmapped_lines": F.sum(
            F.when(F.isnotnull("grid_id") & F.isnull("mapped"), F.col("lines"))
        ),
    }
    has_no_errors = F.greatest("future_lines", "bad_cell_lines", "unmapped_lines") == 0
    return (
        headers.join(
            cell_counts.groupBy(DELIVERY_KEY).agg(*alias_columns(**counts)),
            DELIVERY_KEY,
            "left",
        )
        .select(*DELIVERY_KEY, *[count_or_zero(name).alias(name) for name in counts])
        .withColumn("passed", (F.col("data_lines") > 0) & has_no_errors)
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Infer each delivery's column types from all of its values and compare them with the expected schema."""
    headers = extract_delivery_headers(lines)
    column_counts = headers.select(
        *DELIVERY_KEY, "header_no", F.array_size("header").alias("width")
    )
    dtypes = [*PARSERS, "string"]
    dtype_index = first_match(
        [
            (F.isnotnull(PARSERS[dtype]("field")), dtypes.index(dtype))
            for dtype in PARSERS
        ],
        len(PARSERS),
    )
    # A mix of integers and doubles widens to double. Any other mix falls back to string.
    compatible = (F.max("kind_no") <= dtypes.index("double")) | (
        F.min("kind_no") == F.max("kind_no")
    )
    inferred_types = (
        _split_data_lines(lines, column_counts)
        .select(
            *DELIVERY_KEY,
            F.posexplode(F.slice("fields", 1, F.col("width"))).alias("index", "field"),
        )
        .filter(F.col("field") != "")
        .withColumn("kind_no", dtype_index)
        .groupBy(*DELIVERY_KEY, (F.col("index") + 1).alias("column_position"))
        .agg(
            F.when(compatible, F.get(F.lit(dtypes), F.max("kind_no")))
            .otherwise("string")
            .alias("found_type")
        )
    )
    name = F.col("column_name")
    expected = F.col("expected_type")
    actual = F.col("inferred_type")
    is_valid_type = (
        (actual == expected)
        | (actual == "empty")
        | ((actual == "integer") & (expected == "double"))
    )
    return (
        headers.withColumn(
            "column_name", F.explode(F.array_union("header", F.lit(REQUIRED_HEADERS)))
        )
        .withColumn(
            "column_position",
            F.nullif(F.array_position("header", name), F.lit(0)).cast("int"),
        )
        .join(inferred_types, [*DELIVERY_KEY, "column_position"], "left")
        .select(
            *DELIVERY_KEY,
            "column_name",
            "column_position",
            *alias_columns(
                expected_type=first_match(
                    [
                        (name == header, dtype)
                        for header, dtype in EXPECTED_TYPES.items()
                    ]
                ),
                inferred_type=F.when(
                    F.isnotnull("column_position"),
                    F.coalesce("found_type", F.lit("empty")),
                ),
            ),
        )
        .withColumn("conforms", is_true(expected.isNotNull() & is_valid_type))
    )


def classify_deliveries(lines: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Classify each delivery as NEW, RETRY, ALREADY_LOADED or IGNORED using only its file name and the audit log."""
    history = ingestion_log.groupBy(F.col("filename").alias("file_name")).agg(
        *alias_columns(
            log_entries=F.count("*"),
            last_processed_at=F.max("processed_at"),
            was_valid=F.bool_or(F.col("status") == "VALID"),
        )
    )
    rules = [
        (~is_activity_file("file_name"), "IGNORED"),
        (F.col("was_valid"), "ALREADY_LOADED"),
        (F.isnotnull("log_entries"), "RETRY"),
    ]
    return (
        lines.groupBy(DELIVERY_KEY)
        .agg(F.count("*").alias("line_count"))
        .join(history, "file_name", "left")
        .withColumns(
            {
                "log_entries": count_or_zero("log_entries"),
                "decision": first_match(rules, "NEW"),
            }
        )
        .drop("was_valid")
    )


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each data line to its delivery's row in `layouts` and split it into `fields`."""
    return (
        lookup_join(
            lines.filter(F.col("line_text") != ""), layouts, DELIVERY_KEY, "line_no"
        )
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", F.split("line_text", ","))
    )


def _parse_required_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract each required column from the data lines as raw `<name>_text` (null if empty) and parsed `<name>`."""

    def get_field_text(name: str) -> Column:
        return F.nullif(F.get("fields", F.col(f"{name}_index")), F.lit(""))

    indexes = [
        (F.array_position("header", header) - 1)
        .cast("int")
        .alias(f"{header.lower()}_index")
        for header in REQUIRED_HEADERS
    ]
    return (
        _split_data_lines(lines, headers.select(*DELIVERY_KEY, "header_no", *indexes))
        .withColumns({f"{name}_text": get_field_text(name) for name in RAW_COLUMNS})
        .withColumns(
            {
                name.lower(): PARSERS[dtype](f"{name.lower()}_text")
                for name, dtype in EXPECTED_TYPES.items()
            }
        )
    )
