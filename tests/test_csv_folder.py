"""Folders of CSV files with differing headers. The files are made up for the tests."""

import os

from ordermart.sources.csv_folder import file_headers, read_csv_folder


def write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)


def read(spark, folder, columns, **options):
    rows = read_csv_folder(spark, file_headers(spark, folder), columns, **options).collect()
    return sorted((os.path.basename(r.source_file), *r[:-1]) for r in rows)


def test_columns_are_found_by_name(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    write(folder, {
        "a.csv": "Order ID,Note\nO1,x\nO2,\"a, \"\"b\"\"\"\n",
        "b c.csv": "\ufeff\"note\",other,ORDER ID,note\r\n\"two\nlines\",1,O3,z\r\n",
        "c.csv": "Order ID\nO4\n\nO5",
        "d.csv": "Order ID,Note\n",
        "e.csv": "\n",
        "f.csv": "Order ID,Note\nO6\n",
    })
    assert file_headers(spark, folder).where("header IS NULL").count() == 1
    got = [tuple(v or "" for v in row) for row in read_csv_folder(spark, file_headers(spark, folder), ["order_id", "note"]).select("order_id", "note").collect()]
    assert sorted(got) == [("O1", "x"), ("O2", 'a, "b"'), ("O3", "two\nlines"), ("O4", ""), ("O5", ""), ("O6", "")]


def test_one_large_file_is_read_by_several_tasks(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    write(folder, {"large.csv": "Order ID,Note\n" + "".join(f"O{i},{'x' * 50}\n" for i in range(20_000))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        lines = read_csv_folder(spark, file_headers(spark, folder), ["order_id"], line_breaks=False)
        assert lines.rdd.getNumPartitions() > 5
        assert lines.select("order_id").distinct().count() == lines.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_folder_without_records(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    write(folder, {"a.csv": "\n"})
    assert read(spark, folder, ["order_id"]) == []
