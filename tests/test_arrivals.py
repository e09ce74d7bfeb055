"""The arrival-log stream (rows made up for the test)."""

import datetime
import tempfile

from pyspark.sql import functions as F

from formwright.streaming import arrivals
from formwright.tables import SCHEMAS


def test_submissions_per_day_stream(spark):
    log = tempfile.mkdtemp(prefix="formwright-log-")
    out = tempfile.mkdtemp(prefix="formwright-perday-")
    t = datetime.datetime
    rows = [
        ("a", "K1", 1, None, None, "team", t(2026, 1, 5, 10), t(2026, 1, 5, 11)),
        ("b", "K2", 1, None, None, "team", t(2026, 1, 5, 12), t(2026, 1, 7, 13)),
        ("c", "K3", 1, None, None, "team", t(2026, 1, 6, 9), t(2026, 1, 6, 9, 30)),
    ]
    batches = [rows[:2], [rows[1], rows[2]], [("d", None, 1, None, None, "team", t(2026, 1, 5, 8), t(2026, 2, 20))]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMAS["form_registry"]).coalesce(1).write.mode("append").parquet(log)
        q = arrivals.run_submissions_per_day(spark, log, f"{out}/counts", f"{out}/ckpt", files_per_batch=1)
        q.awaitTermination()
    got = sorted((r.day.isoformat(), r.n_forms, r.n_late) for r in spark.read.parquet(f"{out}/counts").collect())
    assert got == [("2026-01-05", 3, 2), ("2026-01-06", 1, 0)]
    assert F is not None
