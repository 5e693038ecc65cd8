"""Product dumps parsed from raw lines, and the keyword index they update."""

from __future__ import annotations

import random
import re

import pytest
from shelfwise.sources import dump


def parse(lines):
    """The documents of one file, line by line."""
    docs, doc = [], None
    for line in (text.rstrip("\r") for text in lines):
        if found := re.fullmatch(r"\s*Id:\s*(\d+)\s*", line):
            doc = {"id": int(found[1]), "asin": None, "title": None, "group": None, "salesrank": 0, "similar": [], "categories": [], "reviews": [], "overall": (0, 0, 0.0)}
            docs.append(doc)
        elif doc is None:
            continue
        elif found := re.fullmatch(r"\s*(ASIN|title|group): (.*)", line):
            doc[found[1].lower()] = found[2]
        elif found := re.fullmatch(r"\s*salesrank: (\d+)", line):
            doc["salesrank"] = int(found[1])
        elif found := re.fullmatch(r"\s*similar: (.*)", line):
            doc["similar"] = found[1].split()[1:]
        elif line.lstrip().startswith("|"):
            pieces = [p for p in line.strip().split("|") if p]
            doc["categories"].append([(p[: p.rindex("[")], int(p[p.rindex("[") + 1 : -1])) for p in pieces])
        elif found := re.fullmatch(r"\s*reviews: total: (\d+)  downloaded: (\d+)  avg rating: (\S+)", line):
            doc["overall"] = (int(found[1]), int(found[2]), float(found[3]))
        elif found := re.fullmatch(r"\s*(\S+)\s+cutomer:\s+(\S+)\s+rating:\s+(\d+)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)", line):
            doc["reviews"].append((found[1], found[2], *map(int, found.groups()[2:])))
    return docs


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return value


def test_odd_lines(spark):
    # Made up for the test: one record with parts missing or out of place.
    lines = ["title: before any record", "Id: 1", "ASIN:X", "  title:  two  blanks ", "Id: 2 of 3", "  |A [x][12]|[7]|", "salesrank: many", " Id:  2 ", "ASIN: Y"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "dump_file string, line_no long, line string")
    first, second = dump.parse_dump(rows).orderBy("line_no").collect()
    assert (first["id"], first["asin"], first["title"], first["salesrank"]) == (1, None, " two  blanks ", 0)
    assert plain(first["categories"]) == ((("A [x]", 12), ("", 7)),)
    assert (second["id"], second["asin"], second["title"]) == (2, "Y", None)
    assert dump.parse_dump(rows.limit(0)).collect() == []


def rows(df):
    return sorted(map(tuple, df.select("term", "asin", "tf", "length").collect()))
