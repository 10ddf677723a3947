"""Inventory constants and column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns
from acrewatt.functions.text import parse_grouped_number

LOCATION = LatLonColumns("lat", "long")

# The inventory has no facility ID and names repeat across states, so name and state form a composite key.
FACILITY_KEY = ("facility_name", "state")

# Status values as entered by the editors, grouped by lifecycle stage.
EMERGING_STATUSES = (
    "Proposed",
    "Pre-proposal",
    "Approved/Permitted/Under construction",
    "Expanding",
)
BUILT_STATUSES = ("Operating", "Approved/Permitted/Under construction", "Expanding")
STALLED_STATUSES = ("Cancelled", "Suspended")
KNOWN_STATUSES = ("Operating", *EMERGING_STATUSES, *STALLED_STATUSES)

# Editors rarely record 'No', so 'Unknown' is the comparison group for facilities with pushback.
HAS_COMPARABLE_PUSHBACK = "community_pushback IN ('Yes', 'Unknown')"


def has_status(statuses: tuple[str, ...]) -> Column:
    """Return whether `status` exactly matches one of `statuses`, or null if it is null."""
    return F.col("status").isin(*statuses)


def status_group() -> Column:
    """Classify a facility as `emerging` (planned or growing), `operating` or `other` (including a null status)."""
    return F.expr(
        "CASE WHEN is_emerging THEN 'emerging' WHEN status = 'Operating' THEN 'operating' ELSE 'other' END"
    )


def acreage() -> Column:
    """Parse the property size as a number. The cleaned table retains the raw string."""
    return parse_grouped_number("property_size_acres")


def operator_key() -> Column:
    """Return the trimmed, lowercased operator name, or null if it is blank."""
    return F.expr("nullif(lower(trim(operator_name)), '')")
