"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from retailflow.__main__ import main


def test_cli_writes_a_job_result(spark, tiny_root, scratch):
    main(["inventory.inventory_net", "--root", tiny_root, "--out", f"{scratch}/net"])
    from retailflow.plans import inventory
    written = spark.read.parquet(f"{scratch}/net")
    assert written.exceptAll(inventory.inventory_net(spark, tiny_root)).count() == 0
    assert written.count() == inventory.inventory_net(spark, tiny_root).count()


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["inventory.no_such_job", "--root", "/nowhere"])
    with pytest.raises(SystemExit):
        main(["no_such_module.job", "--root", "/nowhere"])
