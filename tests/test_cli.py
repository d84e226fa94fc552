"""The command line runs the jobs end to end."""

import tempfile

from adspend.__main__ import main
from adspend.plans import reports


def test_report_and_batch_commands(spark, sf0001):
    out = tempfile.mkdtemp(prefix="adspend-test-cli-")
    main(["report", "--tables", sf0001, "--out", f"{out}/hourly"])
    assert spark.read.parquet(f"{out}/hourly").count() == reports.hourly_report(spark, sf0001).count()
    main(["batch", "--tables", sf0001, "--out", f"{out}/batch"])
    ledger = spark.read.parquet(f"{out}/batch/ledger")
    assert ledger.count() > 0 and ledger.where("NOT complete").count() == 0
