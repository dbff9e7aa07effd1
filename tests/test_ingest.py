"""The ingest job: stored paths are skipped on a rerun and nothing is registered twice."""

from __future__ import annotations

import datetime as dt
from tableharvest.sources import tables


def test_status_merge_in_one_pass_equals_merging_log_by_log(spark, data_root, tmp_path):
    from tableharvest.operators import logs as lg
    from tableharvest.plans import status
    from tableharvest.sources import tables

    combined = lg.combine_logs(tables.run_logs(spark, f"{data_root}/odd"))
    one_pass = status.merge_logs_in_order(spark, combined, str(tmp_path / "one"))
    per_log = status.merge_logs_in_order(spark, combined, str(tmp_path / "each"), per_log=True)
    key = lambda r: (r["year"], r["file_path"])
    assert sorted(one_pass.collect(), key=key) == sorted(per_log.collect(), key=key)
    # Merging the whole history again changes nothing.
    again = status.merge_logs_in_order(spark, combined, str(tmp_path / "one"))
    assert sorted(again.collect(), key=key) == sorted(one_pass.collect(), key=key)
