"""MLlib vector helpers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def active_indices(vector) -> Column:
    """Positions of the non-zero entries of an MLlib vector, ascending, as
    ``array<int>``, for dense and sparse vectors alike.

    The vector is expanded to an array on the JVM, so use it for narrow
    vectors; the click-model jobs take active indices from the vocabulary
    instead.
    """
    v = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    marked = F.transform(v, lambda x, i: F.when(x != 0, i))
    return F.filter(marked, lambda i: i.isNotNull()).cast("array<int>")
