"""Backups round trip, and a damaged or unfinished one is refused before anything is written."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from ledgerflow.plans import backup

RUN_AT = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up tables: one partitioned, with repeated rows, NULLs and NaN; one without rows; one plain."""
    root = tmp_path_factory.mktemp("stored")
    rows = [("a", float("nan"), 1), ("a", float("nan"), 1), (None, 1.5, 1), ("b", None, 2), ("c", 0.0, None)]
    spark.createDataFrame(rows, "name string, amount double, month int").write.partitionBy("month").parquet(f"{root}/days")
    spark.createDataFrame([], "name string").write.parquet(f"{root}/empty")
    spark.createDataFrame([("x", "y")], "k string, v string").write.parquet(f"{root}/types")
    return {name: spark.read.parquet(f"{root}/{name}") for name in ("days", "empty", "types")}


@pytest.fixture(scope="module")
def folder(stored, tmp_path_factory):
    return backup.back_up(stored, str(tmp_path_factory.mktemp("backups")), RUN_AT)


def test_round_trip(spark, stored, folder, tmp_path):
    found = backup.compare_tables(stored, backup.restore(spark, folder, str(tmp_path / "restored"))).collect()
    assert [tuple(r) for r in found] == [("days", 5, 5, True), ("empty", 0, 0, True), ("types", 1, 1, True)]


def test_a_backup_knows_the_rows_it_holds(spark, stored, folder, tmp_path):
    """So a restore can be proven without the stored rows, and a row lost on the way is seen."""
    marks = backup.marks_of_backup(spark, folder)
    assert marks == {name: table.agg(*backup.row_marks(table)).first().asDict() for name, table in stored.items()}
    restored = backup.restore(spark, folder, str(tmp_path / "restored"))
    assert [r.identical for r in backup.compare_tables(stored, restored, marks).collect()] == [True, True, True]
    restored["days"].dropDuplicates().write.partitionBy("month").parquet(str(tmp_path / "less"))
    less = {**restored, "days": spark.read.parquet(str(tmp_path / "less"))}
    assert [r.identical for r in backup.compare_tables(stored, less, marks).collect()] == [False, True, True]


def test_comparison_sees_every_difference(spark, stored, tmp_path):
    days = stored["days"]
    changed = {
        "one copy less": days.dropDuplicates(), "a NULL moved": spark.createDataFrame([("y", "x")], "k string, v string"),
        "other partitioning": days, "another type": days.withColumn("amount", days["amount"].cast("float")),
    }
    for label, table in changed.items():
        table.write.partitionBy(*([] if label in ("other partitioning", "a NULL moved") else ["month"])).parquet(str(tmp_path / label))
        name = "types" if label == "a NULL moved" else "days"
        other = spark.read.parquet(str(tmp_path / label))
        assert not backup.compare_tables({name: stored[name]}, {name: other}).first()["identical"], label


def test_an_earlier_backup_is_never_changed(spark, stored, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        backup.back_up(stored, folder.rsplit("/", 1)[0], RUN_AT)
    assert set(backup.check_backup(spark, folder)) == set(stored)


@pytest.mark.parametrize("damage", ["altered file", "missing file", "unknown file", "no marker", "altered manifest"])
def test_damage_is_refused(spark, folder, tmp_path, damage):
    """Each case deliberately damages a copy of the backup."""
    copy = tmp_path / folder.rsplit("/", 1)[-1]
    shutil.copytree(folder, copy, ignore=shutil.ignore_patterns("*.crc"))
    file = next(copy.glob("tables/days/*/*.parquet"))
    if damage == "altered file":
        data = bytearray(file.read_bytes())
        data[10] ^= 1
        file.write_bytes(data)
    elif damage == "missing file":
        file.unlink()
    elif damage == "unknown file":
        shutil.copy(file, file.with_name("more.parquet"))
    elif damage == "no marker":
        shutil.rmtree(copy / "complete")
    else:
        table = spark.read.parquet(str(copy / "manifest")).limit(1)
        table.write.mode("append").parquet(str(copy / "manifest"))
    with pytest.raises(backup.DamagedBackup):
        backup.restore(spark, str(copy), str(tmp_path / "restored"))
    assert not (tmp_path / "restored").exists()
