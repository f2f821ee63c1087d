import re

from starhouse.quality import profiling
from starhouse.sources.feeds import parquet_feeds
from tests.feeds import write_feeds
from tests.plans import max_shuffled_rows


def test_profiling_parallelism_scales_with_feed_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 1000, raising=False)
    lines = [(f"O{n}", "Tea" if n % 4 else "N/A", None) for n in range(4000)]
    feed_dir = write_feeds(
        tmp_path, lambda count: range(0, count << 12, 1 << 12), order_item_feed=lines
    )
    profile_df = profiling.profile_columns(parquet_feeds(spark, feed_dir))
    assert {
        row[1:] for row in profile_df.collect() if row.feed == "order_item_feed"
    } == {
        ("order_id", 4000, 0, 4000, 5, "O0", 1),
        ("item_name", 4000, 1000, 1, 3, "Tea", 3000),
        ("price", 4000, 4000, 0, None, None, 0),
    }
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    assert (
        max(
            map(int, re.findall(r"hashpartitioning\([^)]*value#\d+, (\d+)\)", plan)),
            default=0,
        )
        == 13
    )
    # After partial aggregation, each task shuffles one row for each of the three repeated values.
    assert max_shuffled_rows(profile_df, "place") == 4000 + 3 * 13
