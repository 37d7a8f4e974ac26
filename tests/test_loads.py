"""The accounted load: outcomes, stored tables, and loads that are repeated or stopped."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from mercator.plans import loads, quality, unit_values
from mercator.session import checkpoint_root
from mercator.sources.tables import load_table, read_trade_files, read_trade_lines
from sql_compare import assert_same, canonical


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(loads.run_trade_load_run(spark, data_dir), data_dir, loads.TRADE_LOAD_RUN_SQL)


def test_repeated_and_stopped_loads_end_alike(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, files = read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir)
    areas, commodities = load_table(spark, data_dir, "areas"), load_table(spark, data_dir, "commodities")
    once = loads.load_deliveries(lines, files, areas, commodities, f"{workdir}/once")
    expected = canonical(once.collect())
    trades = canonical(loads.read_loaded_trades(spark, f"{workdir}/once").collect())
    assert all(r.received_lines == r.loaded_lines + r.quarantined_lines for r in once.where("outcome = 'loaded'").collect())

    # The latest deliveries come in a second load; one of them was stored by a load that stopped before its ledger.
    root = f"{workdir}/twice"
    median = files.select(F.median(F.col("delivered_at").cast("timestamp").cast("long"))).first()[0]
    early = files.where(F.col("delivered_at").cast("timestamp").cast("long") <= median)
    loads.load_deliveries(lines.join(early, "file_name", "left_semi"), early, areas, commodities, root)
    late = files.join(early, "delivery_id", "left_anti").where("kind = 'original'").limit(1)
    before = canonical(loads.read_loaded_trades(spark, root).collect())
    loads._sort_lines(lines.join(late, "file_name", "left_semi"), areas, commodities, root)
    assert canonical(loads.read_loaded_trades(spark, root).collect()) == before
    for _ in range(2):
        assert canonical(loads.load_deliveries(lines, files, areas, commodities, root).collect()) == expected
        assert canonical(loads.read_loaded_trades(spark, root).collect()) == trades

    loaded = lines.join(once.where("outcome = 'loaded'"), "file_name", "left_semi")
    assert canonical(loads.read_quarantine(spark, root).collect()) == canonical(quality.quarantine_bad_lines(loaded).collect())
    good = loaded.join(loads.read_quarantine(spark, root), ["file_name", "value"], "left_anti")
    stored = loads.read_loaded_trades(spark, root).where("value >= 0")
    assert canonical(stored.collect()) == canonical(unit_values.enriched_trades(good, areas, commodities).select(stored.columns).collect())


def test_stored_folders_follow_years_not_deliveries(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    loads.run_trade_load_run(spark, data_dir, workdir)
    # Made-up deliveries: the same lines once more under other names.
    again = lambda table: table.withColumn("file_name", F.concat("file_name", F.lit(".again")))
    lines, files = read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir)
    areas, commodities = load_table(spark, data_dir, "areas"), load_table(spark, data_dir, "commodities")
    root = f"{workdir}/more"
    loads.load_deliveries(lines.union(again(lines)), files.union(again(files)), areas, commodities, root)
    folders = [sum(bool(names) for _, _, names in os.walk(f"{place}/trades/")) for place in (workdir, root)]
    assert folders[0] == folders[1]
    assert loads.read_loaded_trades(spark, root).count() == 2 * loads.read_loaded_trades(spark, workdir).count()


def test_only_bad_lines_are_stored_as_text_before_they_are_sorted(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    areas, commodities = load_table(spark, data_dir, "areas"), load_table(spark, data_dir, "commodities")
    # Made-up lines: two trades, one of them repeated, and a blank, a short and a missing line.
    trade, other = "A;2000;1;c;Export;5;;kg;3;cat", "B;2001;1;c;Import;-2;7;kg;;cat"
    lines = lines_frame(spark, [trade, trade, other, "", "short;line", None], "f/1.csv")
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    loads._sort_lines(lines, areas, commodities, workdir)
    (made,) = (name for name in set(os.listdir(folder)) - before if name.startswith("checked-lines"))
    checked = spark.read.parquet(f"{folder}/{made}")
    assert canonical(checked.select("line", "reason").collect()) == canonical(
        [(None, None)] * 3 + [("", "blank"), ("short;line", "field_count"), (None, "year")]
    )
    bad = spark.read.parquet(f"{workdir}/quarantine").select("file_name", "value", "reason")
    assert canonical(bad.collect()) == canonical(quality.quarantine_bad_lines(lines).collect())
    assert spark.read.parquet(f"{workdir}/trades").count() == 3


def test_a_later_load_does_not_count_earlier_lines_again(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, files = read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir)
    areas, commodities = load_table(spark, data_dir, "areas"), load_table(spark, data_dir, "commodities")
    expected = canonical(loads.load_deliveries(lines, files, areas, commodities, f"{workdir}/once").collect())
    root = f"{workdir}/twice"
    first = files.orderBy("delivered_at").limit(2)
    loads.load_deliveries(lines.join(first, "file_name", "left_semi"), first, areas, commodities, root)
    # Text in place of the stored lines, made up so that reading them would fail.
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet") and "/ledger/" not in folder:
                with open(f"{folder}/{name}", "w") as stored:
                    stored.write("not a table")
    for _ in range(2):
        assert canonical(loads.load_deliveries(lines, files, areas, commodities, root).collect()) == expected
