"""File and catalog round trips of the retail tables."""

from __future__ import annotations

import pytest

from tidemill.plans import retail_io as IO
from tidemill.plans import retail_io_sql as Q

from .conftest import assert_same_rows, duck

CASES = [
    ("customer_json_roundtrip", IO.customer_json_roundtrip_job, Q.CUSTOMER_JSON_ROUNDTRIP_SQL),
    ("orders_csv_roundtrip", IO.orders_csv_roundtrip_job, Q.ORDERS_CSV_ROUNDTRIP_SQL),
    ("part_orc_roundtrip", IO.part_orc_roundtrip_job, Q.PART_ORC_ROUNDTRIP_SQL),
    ("nation_name_text_roundtrip", IO.nation_name_text_roundtrip_job, Q.NATION_NAME_TEXT_ROUNDTRIP_SQL),
    ("nation_save_modes", IO.nation_save_modes_job, Q.NATION_SAVE_MODES_SQL),
    ("orders_csv_strings", IO.orders_csv_strings_job, Q.ORDERS_CSV_STRINGS_SQL),
    ("region_name_files", IO.region_name_files_job, Q.REGION_NAME_FILES_SQL),
    ("orders_priority_counts_sql", IO.orders_priority_counts_sql_job, Q.ORDERS_PRIORITY_COUNTS_SQL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks, empty text and nulls inside fields.
    rows = [(1, 'a|b', 'say "hi"'), (2, "two\nlines", ""), (3, None, "\\N?"), (4, "  padded ", None)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    IO.write_delimited(df, str(tmp_path / "out"))
    back = sorted(IO.read_delimited(spark, str(tmp_path / "out"), df.schema).collect())
    assert [tuple(r) for r in back] == rows


def test_customer_table_columns(spark, sf001):
    got = IO.customer_table_columns_job(spark, sf001).orderBy("position").collect()
    want = duck(sf001).execute("DESCRIBE customer").fetchall()
    assert [r.column_name for r in got] == [w[0] for w in want]
    assert got[0].table_rows == duck(sf001).execute("SELECT count(*) FROM customer").fetchone()[0]


def test_part_external_table_keeps_files(spark, sf001):
    rows = IO.part_external_table_job(spark, sf001).collect()
    n = duck(sf001).execute("SELECT count(*) FROM part").fetchone()[0]
    assert len(rows) == n and rows[0].table_rows == n
