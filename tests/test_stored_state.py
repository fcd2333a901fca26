"""Stored state across sessions: only newly landed snapshots are worked on again."""

import json
import os
import subprocess
import sys

from tests.compare import data_dir

# One session of its own: refresh, then report what the stores hold and when it was written.
SESSION = """
import json, os, sys
from pyspark.sql import functions as F
from rentscope.plans import listings, refresh
from rentscope.session import build_session
from rentscope.streaming.curate_stream import curate_listings_incremental

folder, work, run_date = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4)
spark.sparkContext.setLogLevel("ERROR")
manifest = refresh.stage_snapshots(spark, folder).count()
current = refresh.refresh_current_listings(spark, folder, run_date)
rows = listings.curated_listings(spark, folder, run_date)
stream = curate_listings_incremental(spark, folder, run_date)
written = set()
for top, _, names in os.walk(work):
    for n in names:
        if n.startswith("part-") and ("/curated/" in top or "/text/" in top):
            # A superseded snapshot's text moves between the zones without being written again.
            written.add(os.path.join(top, n).replace("/zone=archive", "").replace("/zone=staging", ""))
print("RESULT" + json.dumps({
    "manifest": manifest, "current": current.count(), "rows": rows.count(),
    "stream_equal": stream.exceptAll(rows).isEmpty() and rows.exceptAll(stream).isEmpty(),
    "run_dates": [str(r[0]) for r in rows.where(F.year("last_scraped") < 2005)
                  .select("last_scraped").distinct().collect()],
    "files": sorted(written)}))
spark.stop()
"""


def run_session(folder, work, run_date):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", SESSION, folder, work, run_date], cwd=repo,
                         env={**os.environ, "PYTHONPATH": repo, "PYSPARK_SUBMIT_ARGS":
                              f"--conf spark.checkpoint.dir={work} pyspark-shell"}, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    return json.loads(out.stdout.split("RESULT")[1])


def test_a_new_session_works_only_on_what_landed_since(spark, scratch):
    from pyspark.sql import functions as F
    source = data_dir("sf0.001")
    folder, work = f"{scratch}/tables", f"{scratch}/work"
    raw = spark.read.parquet(f"{source}/listings_raw.parquet")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[-3:]
    raw, last = raw.where(F.col("source_file").isin(files)), files[-1]
    spark.read.parquet(f"{source}/snapshot_manifest.parquet").write.parquet(
        f"{folder}/snapshot_manifest.parquet")
    raw.where(F.col("source_file") != last).coalesce(1).write.parquet(f"{folder}/listings_raw.parquet")
    first = run_session(folder, work, "2001-01-01")
    assert first["stream_equal"] and first["run_dates"] in ([], ["2001-01-01 00:00:00"])

    same = run_session(folder, work, "2002-02-02")
    assert same["files"] == first["files"]
    assert same["stream_equal"] and same["run_dates"] in ([], ["2002-02-02 00:00:00"])

    raw.where(F.col("source_file") == last).coalesce(1).write.mode("append").parquet(
        f"{folder}/listings_raw.parquet")
    more = run_session(folder, work, "2002-02-02")
    assert more["rows"] == raw.count() and more["stream_equal"]
    _, dataset, day, _ = last.split("/")
    new = set(more["files"]) - set(first["files"])
    assert new and all(f"/dataset={dataset}/" in f and day in f for f in new)
    assert not set(first["files"]) - set(more["files"])


def raw_dataset(raw):
    """A dataset with several snapshots."""
    from pyspark.sql import functions as F
    return (raw.groupBy(F.split("source_file", "/")[1].alias("d")).agg(F.count_distinct("source_file").alias("n"))
            .orderBy(F.desc("n"), "d").first()["d"])


def files_below(folder):
    for entry in os.scandir(folder):
        if entry.is_dir():
            yield from files_below(entry.path)
        else:
            yield entry
