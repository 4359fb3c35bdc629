"""Validate zone lookup downloads and enrich results with zone names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.frames import with_column_no_pushdown
from fareline.schemas import ZONE_LOOKUP_SCHEMA, to_ddl

_RAW_LOOKUP_DDL = to_ddl(dict.fromkeys((*ZONE_LOOKUP_SCHEMA, "misfit"), "string"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def validate_lookup_lines(lines: DataFrame) -> DataFrame:
    """Parse the lookup's CSV lines and set a rejection ``reason`` on invalid records.

    The header and empty lines are skipped. A record needs exactly four fields and an integer id.
    All records with a duplicate id are rejected, since the correct one is ambiguous and duplicate
    join keys would fan out trips. Empty fields become null; other text is kept as is.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    records = lines.filter(
        (F.col("line_no") > header_line_no) & (F.col("line_text") != "")
    )
    parsed = with_column_no_pushdown(
        records, "fields", F.from_csv("line_text", _RAW_LOOKUP_DDL, _CSV_OPTIONS)
    )

    raw_id = F.col("fields.LocationID")
    has_four_fields = F.col("fields.misfit").isNull()
    zone_id = F.when(
        has_four_fields & raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("bigint")
    )
    reason = (
        F.when(~has_four_fields, "field_count")
        .when(F.isnull("LocationID"), "bad_id")
        .when(F.count("*").over(Window.partitionBy("LocationID")) > 1, "repeated_id")
    )
    text_columns = [
        F.nullif(F.col("fields")[name], F.lit("")).alias(name)
        for name in [*ZONE_LOOKUP_SCHEMA][1:]
    ]
    return parsed.withColumn("LocationID", zone_id).select(
        "line_no", "line_text", "LocationID", *text_columns, reason.alias("reason")
    )


def normalize_zones(lookup: DataFrame) -> DataFrame:
    """Rename the lookup columns to match the marts."""
    return lookup.select(*ZONE_LOOKUP_SCHEMA).toDF(
        "zone_id", "borough", "zone_name", "service_zone"
    )


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the zone lookup on ``zone_id``. Unmatched zones get nulls.

    Callers aggregate first, so the join runs on totals rather than individual trips.
    """
    return df.join(zones, "zone_id", "left")
