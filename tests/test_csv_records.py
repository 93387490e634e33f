"""Quoted records in many tasks; all texts are made up for the test, some of them broken on purpose."""

import csv
import io
import random

from pyspark.sql import functions as F

from velomart.sources import RAW_TABLES, RawTables
from velomart.sources import feed as fd
from velomart.sources.csv_records import parse_records, read_records, stays_open
from velomart.sources.extracts import load_extract
from velomart.sources.schemas import columns_of


def test_parser_equals_the_csv_module():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice('ab";\n') for _ in range(rng.randint(0, 16)))
        expected = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
        assert [fields for _, fields in parse_records(text, ";")] == expected, text


def test_line_breaks_in_quotes_with_crlf_and_byte_order_mark():
    text = '﻿"a ""x""";b\r\n\r\n"two\r\nlines";wheel 26" black\r\nopen;"to the\nend'
    assert [fields for _, fields in parse_records(text, ";")] == [['a "x"', "b"], ["two\r\nlines", 'wheel 26" black'], ["open", "to the\nend"]]
    assert stays_open('x;"two', False, ";") and not stays_open('lines";"z"', True, ";") and stays_open('""', True, ";")


def test_one_file_in_many_tasks_equals_a_serial_parser(spark, tmp_path):
    rng = random.Random(3)
    fields = ["plain", 'wheel 26"', '"semi;colon"', '"line\nbreak"', '"\n\n"', '"say ""hi"""', "", '""', '"' + "long\n" * 200 + '"', "é"]
    texts = {"one.csv": "﻿" + "".join(";".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(900)),
             "two.csv": 'a;b\n' + '"never closed\n' + "x;y\n" * 900 + "end", "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        spark.conf.set("spark.sql.files.openCostInBytes", "3000")
        records = read_records(spark, str(tmp_path), ";")
        assert spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count() > 20
        got = sorted((r.file.rpartition("/")[2], r.record_no, r.raw_record) for r in records.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted((name, k, raw) for name, text in texts.items() for k, (raw, _) in enumerate(parse_records(text, ";")))


def test_typed_extract_with_malformed_records(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,note,amount\n1,"two\nlines, ""quoted""",2.5\n2,,\nnone,bad,1\n3,26" wheel,0\n')
    good, bad = load_extract(spark, str(tmp_path), "csv", columns_of("id int, note string, amount double"), {"header": "true"})
    assert sorted(map(tuple, good.collect())) == [(1, 'two\nlines, "quoted"', 2.5), (2, None, None), (3, '26" wheel', 0.0)]
    assert [r.raw_record for r in bad.collect()] == ["none,bad,1"]


def test_feed_survives_inch_marks_open_quotes_and_long_notes(spark, root):
    t = RawTables(spark, root)
    account, product = t.customer_account.first().account_number, t.product.first().product_number
    line = f"{{}};2024-05-01;{account};{product};1;9,5;usd;{{}}\n"
    content = "header\n" + line.format("r1", 'wheel 26" black') + line.format("r2", "") + line.format("r3", '"' + "x" * 200_000 + '"') \
        + line.format("r4", '"open') + line.format("r5", "swallowed") * 1000
    files = spark.createDataFrame([("f", None, content)], RAW_TABLES["feed_file"].schema)
    checked = fd.validate_records(fd.feed_records(files), t.customer_account.select("account_number", "customer_id").distinct(),
                                  t.product.select("product_number", "product_id"))
    accepted = {r.order_ref: r.note for r in fd.accepted(checked).collect()}
    assert accepted["r1"] == 'wheel 26" black' and accepted["r2"] is None and len(accepted["r3"]) == 200_000
    assert list(accepted) == ["r1", "r2", "r3", "r4"] and accepted["r4"].endswith("swallowed\n")
    assert fd.rejected(checked).collect() == []
