"""Every query with reference SQL returns the same rows as DuckDB running that SQL over the same
tables, at the small scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import compare
from waferline import jobs
from waferline.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, cfg, folder, name):
    source = os.path.join(data_root, folder)
    ok, message = compare(getattr(jobs, name)(spark, source), source, reference_sql(name, cfg))
    assert ok, message
