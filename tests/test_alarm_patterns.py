"""Sequences of alarm codes against trying every choice of alarms."""

from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from waferline.plans.alarm_patterns import windows_with_patterns

ALARMS = st.lists(st.tuples(st.integers(0, 12), st.sampled_from("abc")), min_size=1, max_size=12, unique=True)


@settings(max_examples=200, deadline=None)
@given(ALARMS, st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=4))
def test_patterns_equal_every_choice(alarms, windows):
    want = Counter()
    for first, last in windows:
        inside = sorted(a for a in alarms if first <= a[0] <= last)
        chosen = [c for n in (2, 3) for c in combinations(inside, n) if all(x[0] < y[0] for x, y in zip(c, c[1:]))]
        want.update({tuple(code for _, code in c) for c in chosen})
    times = {code: np.sort([at for at, c in alarms if c == code]) for code in {c for _, c in alarms}}
    assert windows_with_patterns(times, *np.array(windows).T) == want
