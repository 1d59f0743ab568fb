"""The user-written append-only Parquet stream source."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tidemill.streaming import jobs as S
from tidemill.streaming import streams_sql as Q
from tidemill.streaming.table_source import AppendOnlyParquetReader

from .conftest import assert_same_rows, duck


def test_custom_source_resumes_to_batch_totals(spark, sf001):
    assert_same_rows(S.stream_custom_source_job(spark, sf001), duck(sf001), Q.EVENT_TYPE_TOTALS_SQL)


def test_partitions_cover_offsets_by_row_group_slices():
    folder = tempfile.mkdtemp(prefix="append-only-")
    for name, start, n in [("part-00000.parquet", 0, 25), ("part-00001.parquet", 25, 17)]:
        pq.write_table(pa.table({"k": list(range(start, start + n))}), os.path.join(folder, name),
                       row_group_size=10)
    reader = AppendOnlyParquetReader(folder, StructType.fromJson(
        {"type": "struct", "fields": [{"name": "k", "type": "long", "nullable": True, "metadata": {}}]}))
    assert reader.initialOffset() == {"rows": 0}
    assert reader.latestOffset() == {"rows": 42}
    for lo, hi in [(0, 42), (3, 27), (10, 20), (41, 42), (5, 5)]:
        parts = reader.partitions({"rows": lo}, {"rows": hi})
        got = [v for p in parts for b in reader.read(p) for v in b.column(0).to_pylist()]
        assert got == list(range(lo, hi))
        assert all(p.hi - p.lo <= 10 for p in parts)
