"""Refresh the zone snapshot from a new download of the zone lookup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import cached
from fareline.operators.zones import validate_lookup_lines, normalize_zones
from fareline.schemas import ZONE_LOOKUP_SCHEMA
from fareline.sources.raw import REJECTED_LINE_SCHEMA, RawLayer

log = logging.getLogger(__name__)


def refresh_zones(raw_dir: str, lines: DataFrame) -> DataFrame:
    """Overwrite the snapshot with the valid lines of a lookup CSV and return the stored snapshot.

    Rejected lines go to a separate table with their rejection reasons. If no line is valid, the
    download is treated as corrupt and the existing snapshot is preserved.
    """
    raw = RawLayer(lines.sparkSession, raw_dir)
    with cached(validate_lookup_lines(lines)) as records:
        is_valid = F.isnull("reason")
        valid_count, rejected_count = records.agg(
            F.count_if(is_valid), F.count("reason")
        ).first()
        raw.rejected_zone_lines.overwrite(
            records.filter(~is_valid).select(*REJECTED_LINE_SCHEMA)
        )
        if rejected_count:
            log.warning(
                "%d zone lines rejected, see %s",
                rejected_count,
                raw.rejected_zone_lines.path,
            )
        if valid_count:
            raw.zones.overwrite(records.filter(is_valid).select(*ZONE_LOOKUP_SCHEMA))
        else:
            log.warning("no zone line was accepted, so the old snapshot stays")
    return normalize_zones(raw.zones.read())
