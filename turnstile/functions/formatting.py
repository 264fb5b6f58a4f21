"""Display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_label(x: Column) -> Column:
    """Whole number with a comma every three digits: 7286 for 51000/7 is '7,286'.

    format_number rounds half to even, as the dashboard's labels do.
    """
    return F.format_number(x, 0)
