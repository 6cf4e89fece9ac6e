"""Aggregate month-by-month moments across many monthly series.

The size of the moments depends on the number of months, not the number of series. A model that can
be expressed in terms of them needs only one distributed pass and a small linear algebra step.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


class Moments(NamedTuple):
    """Summed outer products and totals of a set of series, indexed by sorted ``months``."""

    months: np.ndarray
    products: np.ndarray
    totals: np.ndarray


def partial_moments(series: DataFrame) -> DataFrame:
    """Reduce each batch of series to one row of moments per ``region``.

    Each input row has a ``region`` of type long and three parallel arrays: ``months``, ``factors``
    (used for the outer products) and ``terms`` (summed into the totals).
    """
    schema = "region long, months array<string>, products array<double>, totals array<double>"
    sorted_series = series.select(
        "region", "months", "factors", "terms"
    ).sortWithinPartitions("region")
    return sorted_series.mapInPandas(_batch_moments, schema)


def merge_moments(partials: Iterable[pd.DataFrame]) -> Moments:
    """Incrementally sum one region's `partial_moments`."""
    merged = Moments(np.array([], dtype=str), np.zeros((0, 0)), np.zeros(0))
    for row in (row for batch in partials for row in batch.itertuples()):
        n_months = len(row.months)
        partial = Moments(
            row.months.astype(str), row.products.reshape(n_months, n_months), row.totals
        )
        months = np.union1d(merged.months, partial.months)
        products = np.zeros((len(months), len(months)))
        totals = np.zeros(len(months))
        for moments in (merged, partial):
            indices = np.searchsorted(months, moments.months)
            products[np.ix_(indices, indices)] += moments.products
            totals[indices] += moments.totals
        merged = Moments(months, products, totals)
    return merged


def _batch_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for region, series in batch.groupby("region"):
            month_ids, months = pd.factorize(
                np.concatenate(series["months"].tolist()), sort=True
            )
            series_ids = np.repeat(np.arange(len(series)), series["months"].map(len))
            matrix = np.zeros((len(series), len(months)))
            matrix[series_ids, month_ids] = np.concatenate(series["factors"].tolist())
            totals = np.bincount(month_ids, np.concatenate(series["terms"].tolist()))
            rows.append((region, months, (matrix.T @ matrix).ravel(), totals))
        yield pd.DataFrame(rows, columns=["region", "months", "products", "totals"])
