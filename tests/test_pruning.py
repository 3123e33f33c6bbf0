"""Pruning of classification trees by pessimistic error."""

from __future__ import annotations

import random

import pytest

from sensor_analytics.models import classify, pruning


@pytest.mark.parametrize("rows, errors, rate", [(6, 0, 0.206), (9, 0, 0.143), (1, 0, 0.75)])
def test_error_limits_without_errors(rows, errors, rate):
    assert abs(pruning.pessimistic_errors(rows, errors, 0.25) / rows - rate) < 1e-3


def test_more_rows_make_the_estimate_less_pessimistic():
    limits = [pruning.pessimistic_errors(n, n / 10, 0.25) / n for n in (10, 100, 1000)]
    assert limits == sorted(limits, reverse=True) and limits[-1] > 0.1
    assert pruning.pessimistic_errors(4, 4, 0.25) == 4
    assert pruning.pessimistic_errors(20, 0.5, 0.25) < pruning.pessimistic_errors(20, 1, 0.25)


def test_a_noisy_branch_is_cut_and_a_real_one_stays():
    nodes = {0: ([60, 40], 1, 4), 1: ([58, 4], 2, 3), 2: ([30, 2], -1, -1), 3: ([28, 2], -1, -1), 4: ([2, 36], 5, 6),
             5: ([2, 1], -1, -1), 6: ([0, 35], -1, -1)}
    assert pruning.prune(nodes, 0.25) == [0, 0, 0, 1]
    nodes[5] = ([1, 2], -1, -1)
    nodes[6] = ([1, 34], -1, -1)
    assert pruning.prune(nodes, 0.25) == [0, 0, 1, 1]


def test_cross_validated_tree_keeps_the_signal_and_ignores_noise(spark):
    # invented relation: the class follows x, but for one row in ten; z is noise
    rng = random.Random(2)
    rows = []
    for i in range(900):
        x = rng.random()
        rows.append(("f", i, str(x), str(rng.random()), "yes" if (x > 0.6) != (rng.random() < 0.1) else "no"))
    wide = spark.createDataFrame(rows, "file_name string, row_no int, x string, z string, c string")
    attrs = [("x", "numeric", None), ("z", "numeric", None), ("c", "nominal", ["yes", "no"])]
    confusion = classify.entropy_tree_cv(wide, attrs).collect()
    right = sum(r.n for r in confusion if r.actual == r.predicted)
    assert sum(r.n for r in confusion) == 900 and right >= 0.88 * 900
    few = classify.entropy_tree_cv(wide.limit(2), attrs).collect()
    assert sum(r.n for r in few) <= 2
