"""Streaming jobs reach the batch answer, and restarts neither lose nor double rows."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from encore.sources.store import load_store
from encore.streaming import jobs as J

from tests.compare import assert_matches_sql


def _split_source(spark, odd_dir, folder, name, parts):
    """Write one odd-rows table as several files, so a stream sees several arrivals."""
    df = load_store(spark, odd_dir).table(name)
    df.repartition(parts).write.parquet(os.path.join(folder, "all", f"{name}.parquet"))
    files = sorted(glob.glob(os.path.join(folder, "all", f"{name}.parquet", "part-*.parquet")))
    src = os.path.join(folder, "src", f"{name}.parquet")
    os.makedirs(src)
    return files, src


def _arrive(files, src):
    for f in files:
        shutil.copy(f, src)


STREAMS = [
    ("invoice_stream_ingest", "invoice", lambda s, src, t, c: J.ingest_table(s, src, "invoice", "invoice_id", t, c, 1),
     J.INVOICE_STREAM_INGEST_SQL),
    ("invoice_line_stream_ingest", "invoice_line",
     lambda s, src, t, c: J.ingest_table(s, src, "invoice_line", "invoice_line_id", t, c, 1),
     J.INVOICE_LINE_STREAM_INGEST_SQL),
    ("monthly_revenue_stream", "invoice", lambda s, src, t, c: J.monthly_revenue_stream(s, src, t, c, 1),
     J.MONTHLY_REVENUE_STREAM_SQL),
    ("track_sales_stream", "invoice_line", lambda s, src, t, c: J.track_sales_stream(s, src, t, c, 1),
     J.TRACK_SALES_STREAM_SQL),
]


@pytest.mark.parametrize("name,table,run,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_restart_resumes_without_loss_or_doubles(spark, odd_dir, duck_odd, tmp_path, name, table, run, sql):
    files, src = _split_source(spark, odd_dir, str(tmp_path), table, 4)
    source = os.path.dirname(src)
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    _arrive(files[:2], src)
    run(spark, source, target, checkpoint).count()
    _arrive(files[2:], src)
    # Forget the last committed batch, as if the job died after writing it: it is replayed.
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    result = run(spark, source, target, checkpoint)
    assert_matches_sql(result, duck_odd, sql)
