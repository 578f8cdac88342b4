"""Direction-free keys for zone pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_pair(a, b) -> Column:
    """``array(low, high)`` of two values, a NULL placed last.

    ``(9, 5)`` and ``(5, 9)`` give ``[5, 9]``; ``(NULL, 9)`` gives
    ``[9, NULL]``. Unlike ``least``/``greatest`` this keeps the NULL.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.array_sort(F.array(a, b))
