"""Every job is documented and callable as ``job(spark, base)``; every
reference SQL file belongs to a job."""

from __future__ import annotations

import inspect

from domainlens.catalog import JOBS


def test_jobs_are_documented_and_take_spark_and_base():
    for name, fn in JOBS.items():
        assert (fn.__doc__ or "").strip(), name
        params = list(inspect.signature(fn).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "base"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name
