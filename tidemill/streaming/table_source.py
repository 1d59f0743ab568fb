"""A user-written stream source over a folder of Parquet files that only grows.

The source treats the files under a folder, sorted by path, as one append-only log of
rows. An offset is the number of rows before it in that log. Files are only ever added
(with names that sort after the existing ones), so an offset keeps its meaning for good,
and a query restarted from its checkpoint asks for rows from exactly where it stopped:
Spark restores the last committed offset and hands it to ``partitions(start, end)``.

Only file footers (row-group sizes) are read on the driver, once per file. Each planned
partition is one row-group slice, read on an executor with PyArrow and returned as Arrow
record batches, so a batch spreads over as many tasks as it has row groups.

Register with ``spark.dataSource.register(AppendOnlyParquetSource)`` and read with
``spark.readStream.format("append_only_parquet").schema(s).option("path", folder).load()``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

OFFSET_KEY = "rows"


@dataclass
class RowGroupSlice(InputPartition):
    """Rows ``[lo, hi)`` of row group ``group`` of the file at ``path``."""
    path: str
    group: int
    lo: int
    hi: int


def _filesystem(path: str):
    import pyarrow.fs as pafs
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _list_files(folder: str) -> list[str]:
    import pyarrow.fs as pafs
    fs, root = _filesystem(folder)
    infos = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    names = [i.path for i in infos if i.type == pafs.FileType.File and i.path.endswith(".parquet")
             and not i.base_name.startswith((".", "_"))]
    prefix = folder[: folder.index("://") + 3] if "://" in folder else ""
    return sorted(prefix + n if prefix and not n.startswith(prefix) else n for n in names)


def _row_groups(path: str) -> list[int]:
    import pyarrow.parquet as pq
    fs, p = _filesystem(path)
    with fs.open_input_file(p) as f:
        meta = pq.ParquetFile(f).metadata
        return [meta.row_group(i).num_rows for i in range(meta.num_row_groups)]


class AppendOnlyParquetReader(DataSourceStreamReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder = folder
        self.schema = schema
        self._groups: dict[str, list[int]] = {}

    def _layout(self) -> list[tuple[str, list[int]]]:
        files = _list_files(self.folder)
        for f in files:
            if f not in self._groups:
                self._groups[f] = _row_groups(f)
        return [(f, self._groups[f]) for f in files]

    def initialOffset(self) -> dict:
        return {OFFSET_KEY: 0}

    def latestOffset(self) -> dict:
        return {OFFSET_KEY: sum(sum(g) for _, g in self._layout())}

    def partitions(self, start: dict, end: dict) -> list[RowGroupSlice]:
        lo, hi = int(start[OFFSET_KEY]), int(end[OFFSET_KEY])
        out, first = [], 0
        for path, groups in self._layout():
            for i, n in enumerate(groups):
                a, b = max(lo, first), min(hi, first + n)
                if a < b:
                    out.append(RowGroupSlice(path, i, a - first, b - first))
                first += n
                if first >= hi:
                    return out
        return out

    def read(self, partition: RowGroupSlice):
        import pyarrow as pa
        import pyarrow.parquet as pq
        names = [f.name for f in self.schema.fields]
        fs, p = _filesystem(partition.path)
        with fs.open_input_file(p) as f:
            table = pq.ParquetFile(f).read_row_group(partition.group, columns=names)
        table = table.slice(partition.lo, partition.hi - partition.lo)
        target = pa.schema([(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])
        for batch in table.cast(target).to_batches():
            yield batch

    def commit(self, end: dict) -> None:
        pass


def _arrow_type(dt):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    t = to_arrow_type(dt)
    return pa.string() if t == pa.large_string() else t


class AppendOnlyParquetSource(DataSource):
    """Stream source ``append_only_parquet``: rows of a growing folder of Parquet files."""

    @classmethod
    def name(cls) -> str:
        return "append_only_parquet"

    def schema(self):
        raise ValueError("append_only_parquet needs a schema: readStream.schema(...)")

    def streamReader(self, schema: StructType) -> AppendOnlyParquetReader:
        return AppendOnlyParquetReader(self.options["path"], schema)
