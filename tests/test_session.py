"""Session helpers: the package reaches the executors' Python workers, and scratch paths are
fresh folders under the shared checkpoint folder."""

from __future__ import annotations

import pandas as pd

from shelfcast.session import scratch_path, shared_dir, ship_library


def test_workers_import_the_shipped_package(spark):
    ship_library(spark)
    ship_library(spark)  # a second call adds nothing

    def probe(batches):
        import sys
        import zipimport

        archives = [p for p in sys.path if p.endswith("shelfcast.zip")]
        ok = bool(archives) and zipimport.zipimporter(archives[0]).find_spec("shelfcast")
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"], "ok": [bool(ok)] * len(pdf)})

    rows = spark.range(0, 64, numPartitions=4).mapInPandas(probe, "id long, ok boolean")
    assert rows.where("not ok").count() == 0 and rows.count() == 64


def test_scratch_paths_are_fresh_and_shared(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
