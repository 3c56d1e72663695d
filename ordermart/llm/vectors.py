"""Helpers for columns of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers; never null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix per length, each with the vectors' places in the batch."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        values = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
        yield places, values.astype(np.float64).reshape(len(places), size)
