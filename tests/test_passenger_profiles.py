"""Approximate profiles of the passenger table against exact values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from arbor.plans import passengers


def test_quantile_thresholds_lie_at_their_ranks(spark, tiny):
    table = pd.read_parquet(f"{tiny}/passengers.parquet")
    found = passengers.quantile_thresholds(spark, tiny).toPandas()
    assert len(found)
    for feature, rows in found.groupby("feature"):
        values = np.sort(table[feature].dropna().to_numpy(float))
        parts = rows["p_index"].max() + 1
        assert sorted(rows["p_index"]) == list(range(1, parts))
        for row in rows.itertuples():
            wanted = row.p_index * len(values) / parts
            below, up_to = np.searchsorted(values, row.threshold), np.searchsorted(values, row.threshold, "right")
            assert row.n == len(values) and below < up_to
            assert below - 1 <= wanted <= up_to + 1


def test_approximate_distinct_values(spark, tiny):
    table = pd.read_parquet(f"{tiny}/passengers.parquet")
    found = {r.column_name: r for r in passengers.approx_distinct_values(spark, tiny).collect()}
    assert set(found) == set(table.columns)
    for name, row in found.items():
        assert row.distinct == pytest.approx(table[name].nunique(), rel=0.15, abs=1)
