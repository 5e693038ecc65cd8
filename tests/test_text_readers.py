"""Readers of the exchange formats, on small literal files with odd lines.

All ids, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os


def _write(path, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return str(path)


def test_product_dump_records(spark, tmp_path):
    # made-up records: a preamble, CRLF line ends, "Id:" inside a title,
    # a malformed review line and a discontinued product
    text = (
        "# Full information\r\nTotal items: 3\r\n\r\n"
        "Id:   7\r\nASIN: X000000007\r\n  title: Field Notes: Id: Rivers\r\n  group: Book\r\n"
        "  salesrank: 1200\r\n  similar: 2  X000000003  X000000009\r\n  categories: 1\r\n"
        "   |Books[1]|Outdoors[20]|Rivers[31]\r\n"
        "  reviews: total: 3  downloaded: 2  avg rating: 4.5\r\n"
        "    2004-7-8  cutomer: C01  rating: 5  votes:  10  helpful:   9\r\n"
        "    garbage review line\r\n"
        "    2004-12-31  cutomer: C02  rating: 4  votes:   0  helpful:   0\r\n\r\n"
        "Id:   8\r\nASIN: X000000008\r\n  discontinued product\r\n\r\n"
    )
    _write(tmp_path / "dump" / "amazon.txt", text)
    from shelfwise.sources.catalog import read_product_dump

    rows = {r["id"]: r for r in read_product_dump(spark, str(tmp_path / "dump")).collect()}
    assert set(rows) == {7, 8}
    r = rows[7]
    assert r["title"] == "Field Notes: Id: Rivers" and r["product_group"] == "Book" and r["salesrank"] == 1200
    assert list(r["similar"]) == ["X000000003", "X000000009"]
    assert list(r["categories"]) == ["|Books[1]|Outdoors[20]|Rivers[31]"]
    assert [(v["date"], v["customer"], v["rating"], v["votes"]) for v in r["reviews"]] == [
        ("2004-7-8", "C01", 5, 10),
        ("2004-12-31", "C02", 4, 0),
    ]
    assert tuple(r["summary"]) == (3, 2, 4.5)
    gone = rows[8]
    assert gone["title"] is None and gone["salesrank"] == 0 and list(gone["similar"]) == [] and list(gone["reviews"]) == []


def test_collection_reader_casts_ids(spark, tmp_path):
    from shelfwise.sources.tables import read_collection, union_datasets

    _write(tmp_path / "c" / "a.json", '{"productId": 12.0, "asin": "A"}\n{"productId": 7.0, "asin": "B"}\n')
    df = read_collection(spark, str(tmp_path / "c"), "productId double, asin string", "json", ("productId",))
    assert dict(df.dtypes)["productId"] == "bigint"
    assert union_datasets(df, df).count() == 4


def test_report_is_one_headed_row(spark, tmp_path):
    from shelfwise.sources.tables import current_version_path, write_report

    write_report(spark, str(tmp_path / "r"), training_mse=0.25, rows=10)
    back = spark.read.option("header", True).csv(current_version_path(spark, str(tmp_path / "r"))).collect()
    assert [r.asDict() for r in back] == [{"rows": "10.0", "training_mse": "0.25"}]
