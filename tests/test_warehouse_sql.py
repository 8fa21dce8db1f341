"""SQL over the loaded warehouse equals the DataFrame analyses."""

from __future__ import annotations

import os

from roadwatch.plans import analyses, loads
from roadwatch.plans.warehouse_sql import register_analysis_views
from tests.compare import assert_same


def test_sql_views_match_dataframe_analyses(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    loads.load_warehouse(spark, data_dir)
    names = register_analysis_views(spark)
    for name in names:
        expected = getattr(analyses, name)(spark, data_dir).collect()
        assert_same(spark.table(name).collect(), expected, name)
