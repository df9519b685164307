"""Station versions and silent plugs: any landing order, restarts and late pages
end in the result over the whole table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from plugscope.sources.tables import read_table
from plugscope.streaming import history

AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def test_spans_join_over_one_missed_pair():
    us = np.array([0, 1, 2, 5, 9]) * history.SWEEP_US
    first, last = history.joined_spans(us, us)
    assert (first // history.SWEEP_US).tolist() == [0, 5, 9] and (last // history.SWEEP_US).tolist() == [2, 5, 9]
