"""Repair of days that a stream left short."""

from __future__ import annotations

import datetime
from decimal import Decimal
from pathlib import Path

from dagledger.operators.backfill import GAP_TABLE, repair_gaps


def test_only_short_and_missing_days_are_written(spark, tmp_path):
    days = [datetime.date(2025, 9, d) for d in (1, 2, 3)]
    table = str(tmp_path / "totals")
    stored = [(2, Decimal(5), 2, days[0]), (1, Decimal(3), 1, days[1])]
    spark.createDataFrame(stored, GAP_TABLE).write.partitionBy("run_date").parquet(table)
    whole = [(days[0], 2, Decimal(5)), (days[1], 4, Decimal(9)), (days[2], 1, Decimal(1))]
    complete = spark.createDataFrame(whole, "run_date date, n_docs bigint, total_order_value decimal(18,2)")
    untouched = sorted(Path(table, "run_date=2025-09-01").iterdir())
    assert sorted(r.run_date for r in repair_gaps(complete, table).collect()) == days[1:]
    after = sorted(Path(table).rglob("*.parquet"))
    assert repair_gaps(complete, table).isEmpty()
    assert sorted(Path(table).rglob("*.parquet")) == after and sorted(Path(table, "run_date=2025-09-01").iterdir()) == untouched
    rows = {(r.run_date, r.n_docs, int(r.total_order_value), r.streamed_docs) for r in spark.read.schema(GAP_TABLE).parquet(table).collect()}
    assert rows == {(days[0], 2, 5, 2), (days[1], 4, 9, 1), (days[2], 1, 1, 0)}
