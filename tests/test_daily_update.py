"""The daily run goes on where a stopped one left off."""

from __future__ import annotations

import pytest

from domainlens.plans import ingest
from rows import spark_rows


def test_stopped_profile_is_resumed_without_another_ingest(spark, sf001, scratch, monkeypatch):
    ingested, ingest_day = [], ingest.ingest_day
    monkeypatch.setattr(ingest, "ingest_day", lambda *a: ingested.append(a[1]) or ingest_day(*a))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "daily_profile", stopped)
        with pytest.raises(RuntimeError):
            ingest.daily_update(spark, sf001, root=scratch)
    resumed = spark_rows(ingest.daily_update(spark, sf001, root=scratch))
    assert len(ingested) == 1
    assert resumed == spark_rows(ingest.daily_update(spark, sf001, root=scratch))  # a finished day runs in full again
    assert len(ingested) == 2
