from datetime import timedelta

from tests.support.compare import sorted_values
from tripframe.sources.views import publish_table_view, publish_view


def test_view_expires_48_hours_after_latest_publish(spark):
    def set_hour(hour):
        spark.sql(f"DECLARE OR REPLACE VARIABLE test_hour INT DEFAULT {hour}")

    def count_rows_at(hour):
        set_hour(hour)
        return spark.table("offers").count()

    clock = "timestamp_seconds(test_hour * 3600)"
    set_hour(0)
    publish_view(spark.range(3), "offers", clock=clock)
    assert [count_rows_at(47), count_rows_at(48), count_rows_at(24)] == [3, 0, 3]
    publish_view(spark.range(5), "offers", clock=clock)
    assert [count_rows_at(48), count_rows_at(71), count_rows_at(72)] == [5, 5, 0]
    assert [view.name for view in spark.catalog.listTables(pattern="offers*")] == [
        "offers"
    ]


def test_catalog_view_is_readable_from_other_sessions_until_expiry(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(2).write.parquet(path)
    publish_table_view(spark, path, "default.shared_offers")
    assert sorted_values(spark.newSession().table("shared_offers")) == [0, 1]
    publish_table_view(spark, path, "default.shared_offers", lifetime=timedelta(0))
    assert sorted_values(spark.newSession().table("shared_offers")) == []
