"""Intermediate tables and their removal."""

import glob

from fieldsales import jobs
from fieldsales.session import stored, temporary_tables, work_dir


def test_intermediate_tables_go_with_their_block(spark, small_tables, tmp_dir):
    def tables():
        return set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/*-*/_SUCCESS"))

    kept = stored(spark.range(3), "kept")
    before = tables()
    with temporary_tables(spark):
        jobs.company_new_shops(spark, small_tables).write.parquet(f"{tmp_dir}/result")
        assert len(tables()) == len(before) + 1
    assert tables() == before and kept.count() == 3
    assert spark.read.parquet(f"{tmp_dir}/result").count() > 0
