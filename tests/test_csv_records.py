"""Records with quoted line breaks, wherever the file is cut into blocks.  All texts are made up."""

import csv
import random

import pytest

from ordermart.session import new_work_folder
from ordermart.sources.csv_folder import read_csv_table
from ordermart.sources.csv_records import csv_records

TEXTS = ["good", 'a "fine" lamp', "first\nsecond", '",\n"', '\n\n', 'x,"y"\n,"z', "", '"', "é\n" * 40]


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "64")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_records_cross_block_borders(spark, small_blocks, tmp_path):
    pick = random.Random(7)
    rows = [(str(i), pick.choice(TEXTS), pick.choice(TEXTS), "end") for i in range(300)]
    path = tmp_path / "notes.csv"
    with path.open("w", newline="") as out:
        csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerows([("id", "a", "b", "c"), *rows])
    records = csv_records(spark, str(path))
    assert records.getNumPartitions() > 20
    assert sorted(next(csv.reader([r])) if "\n" not in r else next(csv.reader(r.splitlines(True)))
                  for r in records.collect()) == sorted([["id", "a", "b", "c"], *map(list, rows)])
    got = read_csv_table(spark, str(path), "notes")
    assert sorted((str(r.id), r.a or "", r.b or "", r.c) for r in got.collect()) == sorted(rows)


def test_a_stray_quote_changes_only_its_own_field(spark, small_blocks, tmp_path):
    path = tmp_path / "sizes.csv"  # the unquoted inch marks are damage made up for this test
    path.write_text("id,size\n" + "".join(f'{i},5" disk\n' for i in range(100)))
    assert {(r.id, r.size) for r in read_csv_table(spark, str(path), "sizes").collect()} == {
        (i, '5" disk') for i in range(100)}
