"""Running totals along time, for keys with few rows and for busy ones."""

from __future__ import annotations

import random
import re

import pytest

from plugscope.functions.calendar import MICROS_PER_DAY
from plugscope.operators import ordered
from plugscope.operators.timeline import running_totals

LINE = "key STRING, us BIGINT, turn INT, n BIGINT"


def _made_up_line(busy: int) -> list[tuple]:
    r = random.Random(5)
    keys = [f"k{i}" for i in range(400)] * 2 + ["busy"] * busy
    return [(k, i % 40 * MICROS_PER_DAY // 4, i, r.randrange(9)) for i, k in enumerate(keys)]


def _totals(rows: list[tuple]) -> list[tuple]:
    sums, out = {}, []
    for key, us, turn, n in sorted(rows, key=lambda x: x[1:3]):
        sums[key] = sums.get(key, 0) + n
        out.append((key, us, turn, sums[key]))
    return sorted(out)


@pytest.mark.parametrize("most_busy", [1000, 0])
@pytest.mark.parametrize("busy", [0, 500])
def test_totals_of_few_and_of_many_rows(spark, monkeypatch, busy, most_busy):
    monkeypatch.setattr(ordered, "MOST_BUSY", most_busy)
    rows = _made_up_line(busy)
    odd = [(None, 1, 0, 5), ("k1", None, 0, 5)]
    got = running_totals(spark.createDataFrame(rows + odd, LINE), "key", ["turn"], ["n"])
    assert sorted(tuple(r) for r in got.collect()) == _totals(rows)


def test_only_busy_keys_are_carried_from_day_to_day(spark, capsys):
    running_totals(spark.createDataFrame(_made_up_line(500), LINE), "key", ["turn"], ["n"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_NUM") == 1
    carried = plan[plan.index("HashAggregate"):]
    assert re.search(r"Filter .*key#\d+ = busy", carried), plan


def test_busy_keys(spark, monkeypatch):
    rows = spark.createDataFrame(_made_up_line(500) + [(None, 1, 0, 5)] * 100, LINE)

    def found(df):
        return {r.key for r in df.where(ordered.tasks_and_busy(df, "key")[1]).select("key").distinct().collect()}

    assert found(rows) == {"busy", None}
    assert found(rows.where("key = 'k1'")) == {"k1"}
    assert found(rows.where("key = ''")) == set()
    monkeypatch.setattr(ordered, "MOST_BUSY", 1)
    assert len(found(rows)) == 402
