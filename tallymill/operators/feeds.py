"""Parse downloaded CSV snapshots. Each file is read using its own header to handle schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from tallymill.functions.csv_text import (
    csv_fields,
    csv_lines,
    is_number,
    is_integer,
    parse_compact_date,
    parse_number,
)
from tallymill.operators.reports import MEASURES

# Maps each stored column to its header name in the source CSV.
FEED_HEADERS = {
    "state_code": "state",
    "report_date": "date",
    "positive": "positive",
    "negative": "negative",
    "death": "death",
    "total_test_results": "totalTestResults",
    "data_quality_grade": "dataQualityGrade",
}

SNAPSHOT_SCHEMA = (
    "feed_id bigint, line_no int, state_code string, report_date date, positive double, negative double, "
    "death double, total_test_results double, data_quality_grade string"
)
CELLS_SCHEMA = "feed_id bigint, line_no int, state_code string, column_no int, column_name string, value string"


def parse_feeds(
    feeds: DataFrame, *, require_date: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse non-empty data lines into valid ``SNAPSHOT_SCHEMA`` rows and ``(feed_id, line_no, problem, line)`` rejects.

    A line is rejected if its field count differs from the header's, it has no state, or a required date is missing or
    invalid. In accepted lines, missing columns, empty fields and malformed values become null.
    """
    files = _with_header(feeds).select(
        "feed_id",
        "lines",
        size("header").alias("width"),
        array(
            *(
                array_position("header", name).cast("int") - 1
                for name in FEED_HEADERS.values()
            )
        ).alias("places"),
    )
    fields = _explode_lines(files, "line_no > 1 AND line != ''").selectExpr(
        "feed_id",
        "line_no",
        "line",
        "size(fields) = width AS fits",
        *(
            f"nullif(get(fields, places[{i}]), '') AS {name}"
            for i, name in enumerate(FEED_HEADERS)
        ),
    )
    numeric_cols = {name: parse_number(col(name)) for name in MEASURES}
    typed = fields.withColumns(
        {"report_date": parse_compact_date(col("report_date")), **numeric_cols}
    )
    reject_reason = when(~col("fits"), "wrong_width").when(
        isnull("state_code"), "no_state"
    )
    if require_date:
        reject_reason = reject_reason.when(isnull("report_date"), "no_date")
    validated = typed.withColumn("problem", reject_reason)
    return (
        validated.filter("problem IS NULL").select("feed_id", "line_no", *FEED_HEADERS),
        validated.filter("problem IS NOT NULL").select(
            "feed_id", "line_no", "problem", "line"
        ),
    )


def feed_cells(feeds: DataFrame) -> DataFrame:
    """Unpivot the lines that ``parse_feeds`` accepts into one ``CELLS_SCHEMA`` row per raw field."""
    state_index = array_position("header", FEED_HEADERS["state_code"]).cast("int") - 1
    lines = _explode_lines(
        _with_header(feeds).withColumn("state_place", state_index),
        "line_no > 1 AND line != ''",
    )
    cells = lines.selectExpr("*", "get(fields, state_place) AS state_code").selectExpr(
        "feed_id",
        "line_no",
        "state_code",
        "posexplode(if(size(fields) = size(header) AND state_code != '', arrays_zip(header, fields), NULL))",
    )
    cell_exprs = (
        "pos + 1 AS column_no",
        "col.header AS column_name",
        "col.fields AS value",
    )
    return cells.selectExpr("feed_id", "line_no", "state_code", *cell_exprs)


def feed_layouts(feeds: DataFrame) -> DataFrame:
    """Return each distinct ``header`` with its ``missing`` expected columns, feed count and feed id range."""
    layouts = _with_header(feeds).groupBy("header")
    return layouts.agg(
        array_join(array_except(lit(list(FEED_HEADERS.values())), "header"), ",").alias(
            "missing"
        ),
        count("*").alias("n_feeds"),
        F.min("feed_id").alias("first_feed_id"),
        F.max("feed_id").alias("last_feed_id"),
    ).withColumn("header", array_join("header", ","))


def infer_column_types(feeds: DataFrame) -> DataFrame:
    """Infer ``data_type`` and count ``n_empty`` values per feed and column, using lines with the header's field count.

    Integer columns are ``bigint``, widened to ``double`` by any fractional or empty value. Anything else is ``string``.
    """
    # Include the header line with null values, so that a feed without data lines keeps its columns.
    lines = _explode_lines(_with_header(feeds), "line_no = 1 OR line != ''")
    valid_fields = "if(line_no > 1 AND size(fields) = size(header), fields, array())"
    cells = lines.selectExpr("feed_id", "header", f"{valid_fields} AS value")
    cells = cells.selectExpr(
        "feed_id", "posexplode(arrays_zip(header, value)) AS (place, cell)"
    )
    value = col("cell.value")
    type_rank = (
        when(is_integer(value), 1)
        .when((value == "") | is_number(value), 2)
        .when(value.isNotNull(), 3)
    )
    columns = cells.groupBy(
        "feed_id", expr("place + 1 AS column_no"), expr("cell.header AS column_name")
    )
    data_type = (
        when(F.max(type_rank) == 1, "bigint")
        .when(F.max(type_rank) == 2, "double")
        .otherwise("string")
    )
    return columns.agg(
        data_type.alias("data_type"), count_if(value == "").alias("n_empty")
    )


def _with_header(feeds: DataFrame) -> DataFrame:
    files = feeds.filter("csv_text != ''").select(
        "feed_id", csv_lines(col("csv_text")).alias("lines")
    )
    return files.withColumn("header", csv_fields(col("lines")[0]))


def _explode_lines(files: DataFrame, predicate: str) -> DataFrame:
    # posexplode_outer keeps Spark from splitting every file a second time just to test for an empty array.
    lines = files.select("*", posexplode_outer("lines").alias("line_no", "line"))
    lines = lines.withColumn("line_no", col("line_no") + 1).filter(predicate)
    return lines.withColumn("fields", csv_fields(col("line")))
