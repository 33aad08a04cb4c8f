"""Auto-increment ids for appended rows.

New ids continue above the largest id of the target table and rise with
arrival order.  The maximum is one aggregate; the numbering is the
skew-safe ``with_positions`` plan, so no single task sees every new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ARRIVAL = ["ts", "request_id"]


def high_water_mark(table: DataFrame, id_col: str = "id") -> int:
    """Largest id in ``table`` (0 when it is empty)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)
