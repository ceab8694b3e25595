"""Compacting a streamed table while its stream goes on."""

import os
import shutil
from collections import Counter

from tests.test_streaming import T0, dt, folders, land, run_features, yellow_rows
from tripflow.streaming import compaction


def rows(spark, table):
    return Counter(map(tuple, compaction.read_streamed(spark, table).collect()))


def test_compaction_keeps_rows_and_lets_the_stream_go_on(spark, folders):
    root, landing = folders
    table = f"{root}/table"
    assert compaction.read_streamed(spark, table).count() == 0
    seen = Counter()
    for step in range(2):
        for n in range(3):
            land(landing, f"{step}{n}.parquet", yellow_rows(60, T0 + dt.timedelta(hours=n)))
        run_features(spark, landing, compaction.arrived_path(table), f"{root}/checkpoint")
        before = rows(spark, table)
        assert before & seen == seen and before.total() == (step + 1) * 3 * 40
        # A compaction that broke off: its version has trips but no list of files.
        shutil.copytree(f"{compaction.arrived_path(table)}/hour=9", f"{table}/merged/{2 * step + 1}/trips/hour=9")
        done = compaction.compact(spark, table)
        hours = {row[6] for row in before}
        assert done.files_after == len(hours) < done.files_before
        seen = rows(spark, table)
        assert seen == before
        assert compaction.compact(spark, table) == compaction.Compaction(len(hours), len(hours))
        assert rows(spark, table) == before


def test_large_hours_are_cut_into_several_files(spark, folders):
    root, landing = folders
    table = f"{root}/table"
    for n in range(4):
        land(landing, f"{n}.parquet", yellow_rows(60, T0))
    run_features(spark, landing, compaction.arrived_path(table), f"{root}/checkpoint")
    before = rows(spark, table)
    largest = 2 * os.path.getsize(compaction.read_streamed(spark, table).inputFiles()[0].removeprefix("file://"))
    done = compaction.compact(spark, table, largest)
    assert len({row[6] for row in before}) < done.files_after <= done.files_before
    assert rows(spark, table) == before
