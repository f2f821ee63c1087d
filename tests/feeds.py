"""Write test rows to a folder of Parquet feeds."""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starhouse.model import feeds

COLUMNS = {
    feed.name: feed.columns for feed in (*feeds.FEEDS, *feeds.DELTA_FEEDS.values())
}
COLUMNS["member_csv_lines"] = ["file_name", "line_text"]


def write_feeds(
    folder: Path,
    positions: Callable[[int], Sequence[int]] = range,
    **rows_by_feed: Sequence[tuple],
) -> str:
    """Write all feeds, empty by default. Rows are written in reverse, so only ``feed_pos`` gives arrival order."""
    assert rows_by_feed.keys() <= COLUMNS.keys()
    folder.mkdir(exist_ok=True)
    for feed_name, columns in COLUMNS.items():
        rows = rows_by_feed.get(feed_name, [])
        arrays = {"feed_pos": pa.array(reversed(positions(len(rows))), pa.int64())}
        for index, column in enumerate(columns):
            arrays[column] = pa.array(
                [row[index] for row in reversed(rows)], pa.string()
            )
        pq.write_table(
            pa.table(arrays), folder / f"{feed_name}.parquet", row_group_size=2000
        )
    return str(folder)


def read_rows(feed_dir: str, feed_name: str) -> list[tuple]:
    """Return a feed's rows in arrival order, in the format that ``write_feeds`` accepts."""
    table = (
        pq.read_table(Path(feed_dir, f"{feed_name}.parquet"))
        .sort_by("feed_pos")
        .select(COLUMNS[feed_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def order(
    order_id,
    order_date="05/05/2023",
    total="10.00",
    member=None,
    store="S1",
    campaign=None,
    subtotal=None,
):
    return order_id, member, store, campaign, order_date, subtotal or total, total


def member(
    member_id, name="Ann Lee", tier="Ember", joined="01/01/2023", expires="31/12/2025"
):
    return member_id, name, tier, joined, expires
