"""Parse, profile and compare the raw exports that investors upload.

Each upload is one row containing the full file text. Its header is resolved once. Its lines are
then exploded into rows, repartitioned in blocks so that a large file does not cause a straggler
task, and split and cast with built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.delimited import (
    amount_in,
    day_in,
    split_fields,
    first_line,
    split_lines,
    infer_field_type,
    strip_byte_order_mark,
)
from gainsmith.functions.money import total
from gainsmith.functions.text import ascii_lower
from gainsmith.operators.bags import latest_per_key
from gainsmith.operators.conservation import conservation_check
from gainsmith.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    repartition_across_cores,
)
from gainsmith.operators.matching import Matching
from gainsmith.operators.running import (
    GroupingStrategy,
    WindowFrame,
    window_max,
    apply_per_group,
)
from gainsmith.policy import ENACTED, LONG_TERM, SHORT_TERM, TERMS, TaxPolicy
from gainsmith.sources.schemas import (
    STATEMENT_SCHEMA,
    STATEMENT_AMOUNTS,
    STATEMENT_HEADERS,
    TRADES_SCHEMA,
)
from gainsmith.sources.tables import InputTables
from gainsmith.workspace import checkpoint

TRADEBOOK = "tradebook"
PUBLISHED = "published"
FILE_KINDS = (TRADEBOOK, *TERMS)
FILE_KEYS = ("account_id", "file_kind")
UPLOAD_ORDER = ("uploaded_at", "file_id")

_TRADE_HEADERS = {name: name for name in TRADES_SCHEMA if name != "account_id"}
_STATEMENT_HEADERS = {
    name: header.lower() for name, header in STATEMENT_HEADERS.items()
}
_VALUE_COLUMNS = tuple({**_TRADE_HEADERS, **_STATEMENT_HEADERS})
_AMOUNT_COLUMNS = ("price", *STATEMENT_AMOUNTS)
_LINES_PER_BLOCK = 1024

# Inferable column types, narrowest first, mapped to the field types each can represent.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
}


def _evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters do not recompute it."""
    return F.explode(F.array(expression))


def _switch_on_file_kind(for_tradebook: Column, for_statement: Column) -> Column:
    return F.when(F.col("file_kind") == TRADEBOOK, for_tradebook).otherwise(
        for_statement
    )


def _split_fields(line: Column) -> Column:
    return _switch_on_file_kind(split_fields(line, ","), split_fields(line, "\t"))


def _parse_header(files: DataFrame) -> DataFrame:
    """Strip byte order marks and add the lowercased ``header`` names, or null if unparseable."""
    return files.withColumn(
        "file_text", strip_byte_order_mark(F.col("file_text"))
    ).withColumn(
        "header",
        _evaluate_once(
            _split_fields(
                ascii_lower(F.nullif(first_line(F.col("file_text")), F.lit("")))
            )
        ),
    )


def _has_each_header_once(headers: dict[str, str]) -> Column:
    count_exprs = (
        f"size(header) - size(array_remove(header, '{header}'))"
        for header in headers.values()
    )
    return F.expr(" AND ".join(f"{count_expr} = 1" for count_expr in count_exprs))


def _header_indices(headers: dict[str, str]) -> Column:
    """Return each value column's field index, or -1 if it belongs to the other kind of file."""
    index_exprs = (
        f"array_position(header, '{headers[name]}') - 1" if name in headers else "-1"
        for name in _VALUE_COLUMNS
    )
    return F.expr(f"cast(array({', '.join(index_exprs)}) AS array<int>)")


def _split_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Explode the first line and all other non-empty lines into rows.

    ``fields`` is null unless the line has the same number of fields as the header.
    """
    numbered_lines = (
        files.withColumn("width", F.size("header"))
        .select("*", F.posexplode_outer(lines).alias("index", "raw_line"))
        .withColumn("line_no", F.expr("coalesce(index + 1, 0)"))
        .filter("line_no < 2 OR raw_line <> ''")
        .drop("file_text", "index")
    )
    return (
        repartition_across_cores(
            numbered_lines, "file_id", F.expr(f"line_no DIV {_LINES_PER_BLOCK}")
        )
        .withColumn("fields", _evaluate_once(_split_fields(F.col("raw_line"))))
        .withColumn("fields", F.expr("if(size(fields) = width, fields, NULL)"))
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty line, with typed values or an error ``reason``.

    Every file produces exactly one row with a ``line_no`` below 2: its header line, or the reason
    the whole file was rejected. Columns of ``files`` other than the text are passed through.
    """
    text = F.col("file_text")
    has_valid_header = _switch_on_file_kind(
        _has_each_header_once(_TRADE_HEADERS), _has_each_header_once(_STATEMENT_HEADERS)
    )
    file_defect = (
        F.when(~F.col("file_kind").isin(*FILE_KINDS), "unknown_kind")
        .when(text.isNull() | (text == ""), "empty_file")
        .when(~has_valid_header.eqNullSafe(True), "bad_header")
    )
    validated_files = _parse_header(files).withColumns(
        {
            "file_defect": file_defect,
            "places": _switch_on_file_kind(
                _header_indices(_TRADE_HEADERS), _header_indices(_STATEMENT_HEADERS)
            ),
        }
    )
    lines = F.when(F.isnull("file_defect"), split_lines(text)).when(
        F.col("file_defect") == "bad_header", F.array(first_line(text))
    )

    raw_value_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(_VALUE_COLUMNS)
    )
    parsers = {"trade_date": day_in, **dict.fromkeys(_AMOUNT_COLUMNS, amount_in)}
    typed_columns = (
        parsers[name](F.col(name)).alias(name) if name in parsers else name
        for name in _VALUE_COLUMNS
    )
    parse_failed = {
        name: f"{name} IS NOT NULL AND typed.{name} IS NULL" for name in parsers
    }
    reason_expr = f"""
        CASE
            WHEN line_no < 2 THEN file_defect
            WHEN fields IS NULL THEN 'bad_fields'
            WHEN {parse_failed["trade_date"]} THEN 'bad_date'
            WHEN {" OR ".join(parse_failed[name] for name in _AMOUNT_COLUMNS)} THEN 'bad_number'
        END AS reason
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    return (
        _split_lines(validated_files, lines)
        .selectExpr("*", *raw_value_exprs)
        .withColumn("typed", _evaluate_once(F.struct(*typed_columns)))
        .selectExpr(
            *passthrough_cols, "line_no", "header", "raw_line", reason_expr, "typed.*"
        )
    )


def _filter_valid_lines(lines: DataFrame, *file_kinds: str) -> DataFrame:
    return lines.filter(
        F.col("file_kind").isin(*file_kinds)
        & (F.col("line_no") > 1)
        & F.isnull("reason")
    )


def get_trade_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed trades with their file ID and line number."""
    return _filter_valid_lines(lines, TRADEBOOK).select(
        "file_id", "line_no", *TRADES_SCHEMA
    )


def get_statement_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed statement rows with their file ID, line number and term."""
    return _filter_valid_lines(lines, *TERMS).select(
        "file_id", "line_no", *STATEMENT_SCHEMA, F.col("file_kind").alias("type")
    )


def get_unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the files and lines that failed to parse, with their raw text."""
    return lines.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "account_id", "reason", "raw_line"
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    is_data = F.col("line_no") > 1
    field_type = F.col("field_type")
    candidate_types = (
        F.when(F.bool_and(field_type.isin(*compatible)), name)
        for name, compatible in _COMPATIBLE_TYPES.items()
    )
    return (
        _split_lines(
            _parse_header(files).filter("header IS NOT NULL"),
            split_lines(F.col("file_text")),
        )
        .select(
            "file_id",
            "header",
            "line_no",
            F.posexplode("fields").alias("place", "field"),
        )
        .withColumn("field_type", F.when(is_data, infer_field_type(F.col("field"))))
        .groupBy(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            F.get("header", "place").alias("column_name"),
        )
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count(field_type).alias("value_count"),
            F.count_if(is_data & field_type.isNull()).alias("null_count"),
        )
    )


def _link_previous_versions(files: DataFrame) -> DataFrame:
    """Return each file that replaced an earlier upload, with its ``previous_file_id``."""

    def add_previous_file_id(
        uploads: DataFrame, grouping: GroupingStrategy
    ) -> DataFrame:
        previous_upload = window_max(F.struct(*UPLOAD_ORDER), WindowFrame.EARLIER)
        linked = (
            grouping.ordered(uploads, *UPLOAD_ORDER)
            .with_totals(previous=previous_upload)
            .rows
        )
        return linked.filter(F.col("previous").isNotNull()).select(
            "file_id", F.col("previous.file_id").alias("previous_file_id")
        )

    return apply_per_group(
        files.select(*FILE_KEYS, *UPLOAD_ORDER), FILE_KEYS, add_previous_file_id
    )


def compare_versions(files: DataFrame) -> DataFrame:
    """Compare each file with its previous version, ignoring row and column order.

    A line counts +1 in the earlier file and -1 in the later one, so shared lines cancel out in a
    single aggregation. The set of header names is compared the same way, as one extra line.
    """
    version_pairs = _link_previous_versions(files).select(
        F.struct("file_id", "previous_file_id").alias("pair"),
        F.explode(F.array("file_id", "previous_file_id")).alias("file_id"),
    )
    is_header = F.col("line_no") < 2
    count_diff = F.col("surplus")
    content = F.when(
        is_header, F.to_json(F.sort_array(F.array_distinct("header")))
    ).otherwise(F.to_json(F.struct(*_VALUE_COLUMNS)))
    row_count_diff = F.when(~F.col("is_header"), count_diff)
    missing = F.col("missing")
    unexpected = F.col("unexpected")
    unreadable = F.col("unreadable")
    verdict = (
        F.when(unreadable, "unreadable")
        .when(F.col("columns_differ"), "column_mismatch")
        .when(missing != unexpected, "row_count_mismatch")
        .when(missing > 0, "value_mismatch")
        .otherwise("equal")
    )
    pair_keys = ["file_id", "previous_file_id", *FILE_KEYS]
    return (
        parse_lines(files.join(version_pairs, "file_id"))
        .select(
            "pair.*",
            *FILE_KEYS,
            "reason",
            is_header.alias("is_header"),
            content.alias("content"),
            F.when(F.col("file_id") == F.col("pair.file_id"), -1)
            .otherwise(1)
            .alias("sign"),
        )
        .groupBy(*pair_keys, "is_header", "content")
        .agg(
            F.sum("sign").alias("surplus"), (F.count("reason") > 0).alias("unreadable")
        )
        .groupBy(*pair_keys)
        .agg(
            F.bool_or("unreadable").alias("unreadable"),
            F.bool_or(F.col("is_header") & (count_diff != 0)).alias("columns_differ"),
            total(F.greatest(row_count_diff, F.lit(0)), "bigint").alias("missing"),
            total(F.greatest(-row_count_diff, F.lit(0)), "bigint").alias("unexpected"),
        )
        .select(
            *pair_keys,
            verdict.alias("verdict"),
            F.when(~unreadable, missing).alias("missing_rows"),
            F.when(~unreadable, unexpected).alias("unexpected_rows"),
        )
    )


@dataclass(frozen=True)
class IngestionResult:
    """The result of running the dating job on investors' latest files.

    Attributes:
        statuses: Each account's ``status``: ``incomplete``, ``unreadable``, ``failed_check``
            or ``published``.
        gains: The dated gains of the published accounts, with ``copies``.
    """

    statuses: DataFrame
    gains: DataFrame


def select_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` of each kind for accounts that uploaded all three kinds.

    There is no fallback to an older upload. The selection does not read any file text.
    """
    file_metadata = files.filter(F.col("file_kind").isin(*FILE_KINDS)).select(
        *FILE_KEYS, *UPLOAD_ORDER
    )
    return (
        latest_per_key(file_metadata, FILE_KEYS, UPLOAD_ORDER)
        .withColumn("kinds", F.count("*").over(Window.partitionBy("account_id")))
        .filter(F.col("kinds") == len(FILE_KINDS))
        .select("file_id")
    )


def ingest_all_files(files: DataFrame, policy: TaxPolicy = ENACTED) -> IngestionResult:
    """Run :func:`ingest_files` for every account in a table of uploads."""
    latest_files = files.join(
        broadcast_if_small(select_latest_files(files)), "file_id", "left_semi"
    )
    return ingest_files(files, latest_files, policy)


def ingest_files(
    uploaders: DataFrame, latest_files: DataFrame, policy: TaxPolicy = ENACTED
) -> IngestionResult:
    """Parse the files chosen by :func:`select_latest_files` once, then date and check their gains.

    Every account in ``uploaders`` gets a status, even if it has no rows in ``latest_files``.
    """
    lines = checkpoint(
        parse_lines(latest_files).select(
            *FILE_KEYS, "line_no", "reason", *_VALUE_COLUMNS
        )
    )
    input_tables = InputTables(
        _filter_valid_lines(lines, TRADEBOOK).select(*TRADES_SCHEMA),
        _filter_valid_lines(lines, SHORT_TERM).select(*STATEMENT_SCHEMA),
        _filter_valid_lines(lines, LONG_TERM).select(*STATEMENT_SCHEMA),
    )
    matching = Matching.of(input_tables, policy)
    gains = checkpoint(matching.counted_gains)

    account_lines = uploaders.select("account_id").unionByName(
        lines, allowMissingColumns=True
    )
    line_counts = account_lines.groupBy("account_id").agg(
        F.count("line_no").alias("lines"), F.count("reason").alias("defects")
    )
    status = (
        F.when(F.col("lines") == 0, "incomplete")
        .when(F.col("defects") > 0, "unreadable")
        .when(~F.col("passed"), "failed_check")
        .otherwise(PUBLISHED)
    )
    check_results = line_counts.join(
        conservation_check(matching.statements, gains), "account_id", "left"
    )
    statuses = checkpoint(check_results.select("account_id", status.alias("status")))
    published_accounts = statuses.filter(F.col("status") == PUBLISHED)
    return IngestionResult(
        statuses, skew_safe_join(gains, published_accounts, ["account_id"], "left_semi")
    )
