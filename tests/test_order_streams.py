"""Current orders and late hand-overs: any arrival order, repeats and restarts give
the result of a plain computation over all rows."""

import os
import random

from marketlens import schemas
from marketlens.sources.marketplace import read_table
from marketlens.sources.run_tables import RunTables
from marketlens.streaming import current_orders_stream as current, late_handovers_stream as late
from marketlens.streaming.folded_table import FoldedTable
from marketlens.streaming.sources import stream_folder
from tests.builders import T0, item, items_df, order, orders_df
from tests.helpers import assert_same_multiset, norm_rows, spark_rows
from tests.test_streaming import land, split_table


def most_advanced(rows):
    """The current export of each order, row by row."""
    def rank(row):
        status = current.STATUS_ORDER.index(row[2]) if row[2] in current.STATUS_ORDER else -1
        return (sum(v is not None for v in row[4:7]), status, [(v is not None, v.encode() if isinstance(v, str) else v) for v in row])
    best = {}
    for row in rows:
        if row[0] is not None and (row[0] not in best or rank(row) > rank(best[row[0]])):
            best[row[0]] = row
    return list(best.values())


def test_current_orders_resume_in_any_order(spark, odd_dir, scratch_dir):
    files = split_table(spark, odd_dir, schemas.ORDERS, os.path.join(scratch_dir, "parts"), 5)
    random.Random(1).shuffle(files)
    tables, src = RunTables(spark, os.path.join(scratch_dir, "tables")), os.path.join(scratch_dir, "src")
    for some in (files[:2], files[2:], []):
        land(some, src)
        current.start(stream_folder(spark, src, schemas.ORDERS, 1), tables, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    raw = [tuple(r) for r in read_table(spark, odd_dir, schemas.ORDERS).collect()]
    assert_same_multiset(spark_rows(tables.read(current.CURRENT_ORDERS)), norm_rows(most_advanced(raw)))
    assert sum(r.copies for r in tables.read(current.WITHOUT_ID).collect()) == sum(r[0] is None for r in raw)


def test_an_advanced_export_stays(spark, scratch_dir):
    tables = RunTables(spark, scratch_dir)
    batches = [[order(status="shipped", delivered=None), order(None), order(None)], [order(status="created", carrier=None, delivered=None)],
               [order("o2", status="odd"), order("o2", status="created")]]
    for batch in (0, 0, 1, 2, 2):
        current.fold_batch(orders_df(spark, batches[batch]), batch, tables)
    assert sorted((r.order_id, r.order_status) for r in tables.read(current.CURRENT_ORDERS).collect()) == [("o1", "shipped"), ("o2", "created")]
    assert [r.copies for r in tables.read(current.WITHOUT_ID).collect()] == [2]


def test_late_handovers_are_reported_and_withdrawn(spark, scratch_dir):
    day = lambda n: T0.replace(day=10 + n)
    tables = RunTables(spark, scratch_dir)

    def add(batch, orders, items=()):
        late.fold_batch(late.order_facts(orders_df(spark, orders)).unionByName(late.item_facts(items_df(spark, list(items)))), batch, tables)
        return {r.order_id: r.handed_over_at for r in tables.read(late.LATE_HANDOVERS).collect()}

    waiting = [order(f"o{i}", status="approved", carrier=None) for i in range(4)]
    assert add(0, waiting, [item(f"o{i}", limit=day(2)) for i in (0, 1, 2, 9)]) == {}
    assert add(1, [order(None, purchase=day(2), carrier=None)]) == {}  # at the deadline, not past it
    assert add(2, [order("o5", purchase=day(3), carrier=None)]) == {"o0": None, "o1": None, "o2": None}
    assert add(3, [order("o0", carrier=day(2)), order("o1", carrier=day(4)), order("o2", status="canceled")]) == {"o1": day(4)}
    assert add(3, [order("o0", carrier=day(2)), order("o1", carrier=day(4)), order("o2", status="canceled")]) == {"o1": day(4)}
    assert add(4, [], [item("o3", limit=None), item("o3", limit=day(1))]) == {"o1": day(4), "o3": None}


def test_parts_of_a_folded_table_carry_over(spark, scratch_dir):
    table = FoldedTable(RunTables(spark, scratch_dir), "peaks", "k", {"low": "min", "high": "max"}, batches_per_part=2)
    for batch in (0, 1, 2, 2, 3, 4):
        table.add(spark.createDataFrame([(batch % 2, batch, batch), (None, 7, batch)], "k int, low int, high int"), batch)
    assert sorted(map(tuple, table.tables.read("peaks").collect()), key=str) == [(0, 0, 4), (1, 1, 3), (None, 7, 4)]
