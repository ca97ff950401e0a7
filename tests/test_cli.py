"""The command-line entry: job lookup, write and show."""

from __future__ import annotations

import pytest

from tablemend.__main__ import find_job, main
from tablemend.plans import feed


def test_find_job_resolves_plans_and_streams():
    assert find_job("feed.hot_update_keys") is feed.hot_update_keys
    assert find_job("quarantine.stream_quarantine_updates").__name__ == "stream_quarantine_updates"
    for bad in ("hot_update_keys", "feed.no_such_job", "nowhere.job", "feed._feed"):
        with pytest.raises(LookupError):
            find_job(bad)


def test_main_writes_the_result(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "hot")
    main(["feed.hot_update_keys", sf0001, out, "--show", "3"])
    written = spark.read.parquet(out)
    assert written.columns == ["key_rank", "emp_id", "n_rows", "share"]
    assert written.count() == 10
    assert "key_rank" in capsys.readouterr().out
