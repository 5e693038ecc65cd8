"""Product dump files as a table of raw lines, parsed into nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines of one file that a task looks through at once for the start of a record.
CHUNK_LINES = 100_000
RECORD_LINE = r"^\s*Id:\s*(\d+)\s*$"
REVIEW_LINE = r"(?s)^\s*(\S.*?)\s+cutomer:\s+(\S.*?)\s+rating:\s+(\d+)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)\s*$"
OVERALL_LINE = r"^\s*reviews:\s+total:\s*(\d+)\s+downloaded:\s*(\d+)\s+avg rating:\s*(\S+)\s*$"
CATEGORY = r"(?s)^(.*)\[(\d+)\]$"


def dump_records(lines: DataFrame) -> DataFrame:
    """``dump_file, line_no, lines``: the text lines of each record and the number
    of its first.  Lines before a file's first record are left out.

    ``lines`` has ``dump_file, line_no, line``.  Files are looked through in chunks,
    so a long file does not end up in one task.
    """
    file = ["dump_file"]
    text = F.regexp_replace("line", "\r+$", "")
    chunk = F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk")
    lines = lines.select(*file, "line_no", text.alias("line"), chunk)
    opened = F.when(F.col("line").rlike(RECORD_LINE), F.col("line_no"))
    so_far = Window.partitionBy(*file, "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*file).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy(*file, "chunk").agg(F.max(opened).alias("last"))
    chunks = chunks.select(*file, "chunk", F.max("last").over(before).alias("carried"))
    placed = lines.withColumn("own", F.max(opened).over(so_far)).join(chunks, [*file, "chunk"])
    placed = placed.withColumn("record", F.coalesce("own", "carried")).where("record is not null")
    records = placed.groupBy(*file, "record").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return records.select(*file, F.col("record").alias("line_no"), F.col("lines.line").alias("lines"))


def matching(pattern: str) -> Column:
    return F.filter("lines", lambda line: line.rlike(pattern))


def last_of(pattern: str, group: int = 1) -> Column:
    """A part of the last line that matches; null when none does."""
    found = matching(pattern)
    return F.regexp_extract(F.get(found, F.size(found) - 1), pattern, group)


def labelled(label: str) -> Column:
    return last_of(rf"(?s)^\s*{label}: (.*)$")


def number(text: Column, kind: str) -> Column:
    return F.coalesce(F.trim(text).try_cast(kind), F.lit(0).cast(kind))


def parse_dump(lines: DataFrame) -> DataFrame:
    """One nested document per record, with the ``dump_file`` and ``line_no`` where
    it starts.

    Labels count only at the start of a line.  Unknown lines are ignored, as are
    review lines that lack a part or hold an unreadable number.  Missing texts are
    null, missing numbers 0 and missing lists empty.
    """
    code = lambda piece: F.coalesce(F.regexp_extract(piece, CATEGORY, 2).try_cast("int"), F.lit(0))
    name = lambda piece: F.when(piece.rlike(CATEGORY), F.regexp_extract(piece, CATEGORY, 1)).otherwise(piece)
    path = lambda line: F.transform(
        F.filter(F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\|"), lambda piece: piece != ""),
        lambda piece: F.struct(name(piece).alias("name"), code(piece).alias("code")),
    )
    part = lambda line, i: F.regexp_extract(line, REVIEW_LINE, i)
    review = lambda line: F.struct(
        part(line, 1).alias("date"),
        part(line, 2).alias("customer"),
        *[part(line, i).try_cast("int").alias(c) for i, c in enumerate(("rating", "votes", "helpful"), 3)],
    )
    readable = lambda r: r["rating"].isNotNull() & r["votes"].isNotNull() & r["helpful"].isNotNull()
    similar = F.filter(F.split(F.coalesce(labelled("similar"), F.lit("")), r"\s+"), lambda asin: asin != "")
    return dump_records(lines).select(
        "dump_file",
        "line_no",
        F.regexp_extract(F.get("lines", F.lit(0)), RECORD_LINE, 1).try_cast("bigint").alias("id"),
        labelled("ASIN").alias("asin"),
        labelled("title").alias("title"),
        labelled("group").alias("group"),
        number(labelled("salesrank"), "int").alias("salesrank"),
        F.slice(similar, 2, 1 << 20).alias("similar"),
        F.transform(matching(r"^\s*\|"), path).alias("categories"),
        F.filter(F.transform(matching(REVIEW_LINE), review), readable).alias("reviews"),
        F.struct(
            number(last_of(OVERALL_LINE, 1), "int").alias("total"),
            number(last_of(OVERALL_LINE, 2), "int").alias("downloaded"),
            number(last_of(OVERALL_LINE, 3), "double").alias("average_rating"),
        ).alias("overall"),
    )
