"""Every job with reference SQL returns what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from chargegrid.plans import clustering, districts, feeds, refresh, siting, status, streams
from tests.compare import assert_same

MODULES = [feeds, status, districts, siting, clustering, refresh, streams]
CASES = [(m, name) for m in MODULES for name in sorted(getattr(m, "REFERENCE_SQL", {}))]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, request, folder, module, name, store_dir):
    data_dir = request.getfixturevalue(folder)
    job = getattr(module, name)
    kwargs = {"store_dir": store_dir} if "store_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, data_dir, **kwargs), module.REFERENCE_SQL[name], data_dir)
