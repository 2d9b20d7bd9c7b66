"""Tests comparing approximate tick gap quantiles with exact ranks in the sorted gaps."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

from rowmill.plans.ticks import tick_gap_quantiles
from tests.support import NOON, add_input_file, settings, make_step

STEPS = {
    1: ("continuous", 100, 60_000),
    2: ("continuous", 100, 500),
    3: ("continuous", 2000, 7),
    4: ("continuous", 3000, 1),
    5: ("continuous", 4000, 0),
    6: ("continuous", 0, 5),
    7: ("continuous", None, 5),
    8: ("fed", 100, 5),
}


def test_quantile_estimates_are_observed_gaps_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(11)
    ticks = []
    gaps_by_delay = defaultdict(list)
    for step_id, (mode, delay, n_gaps) in STEPS.items():
        gaps = [rng.choice([0, int(rng.lognormvariate(11, 2))]) for _ in range(n_gaps)]
        if mode == "continuous" and delay and gaps:
            gaps_by_delay[delay] += gaps
        for micros in accumulate(gaps, initial=0):
            ticks.append(
                (len(ticks), step_id, NOON + timedelta(microseconds=micros), NOON)
            )
        ticks.append((len(ticks), step_id, None, NOON))
    ticks += rng.choices(ticks, k=1000)
    rng.shuffle(ticks)
    add_input_file(tmp_path, "clock_ticks", ticks)
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(n, s[0], delay_ms=s[1]) for n, s in STEPS.items()],
    )

    with settings(spark, {"spark.rowmill.sliceRows": 5000}):
        rows = tick_gap_quantiles(spark, str(tmp_path)).collect()

    assert sorted(row.delay_ms for row in rows) == [100, 2000, 3000]
    for delay, n_gaps, *estimates in rows:
        gaps = sorted(gaps_by_delay[delay])
        assert n_gaps == len(gaps)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(gaps, estimate) + 1
            max_rank = bisect_right(gaps, estimate)
            tolerance = 0.001 * n_gaps + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n_gaps <= max_rank + tolerance
