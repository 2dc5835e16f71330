"""Bounded samples of rows for training classifiers."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def choose(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows chosen by a hash of their ``key`` columns, or all if there are fewer; reruns agree."""
    count = rows.count()
    luck = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return rows if count <= size else rows.where(luck < size / count)


def sample(rows: DataFrame, size: int, *key: str) -> pd.DataFrame:
    """The rows that ``choose`` gives, on the driver, in the order of their ``key`` columns."""
    return choose(rows, size, *key).toPandas().sort_values(list(key), ignore_index=True)


def with_chosen(docs: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """``docs`` joined by ``doc_id`` to about ``size`` of the distinct rows of ``keys``.

    Choosing before the join bounds what is broadcast, so no text is shuffled.
    """
    return docs.join(F.broadcast(choose(keys.distinct(), size, "doc_id")), "doc_id")


def folds(texts: pd.Series, number: int) -> np.ndarray:
    """A fold from 0 for each text, by its hash: copies share one, so no model is tested on what it has seen."""
    return np.array([crc32((t or "").encode()) % number for t in texts], int)
