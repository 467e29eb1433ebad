"""Jobs of one session see files that are added to a source folder."""

from __future__ import annotations

from martwright.plans import queries
from tests import golden


def test_new_source_files_are_loaded(spark, tmp_path):
    folder = str(tmp_path)
    first = golden.build_sources(spark, golden.FIRST_ORDERS)
    for name, table in first.as_dict().items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    before = queries.loaded_warehouse(spark, folder)
    assert queries.loaded_warehouse(spark, folder).store.root == before.store.root
    later = golden.build_sources(spark, golden.SECOND_ORDERS, stamp=golden.SECOND_LOAD)
    later.wide_orders.coalesce(1).write.mode("append").parquet(f"{folder}/wide_orders.parquet")
    assert queries.star_of(spark, folder).f_order.count() > before.star.f_order.count()
