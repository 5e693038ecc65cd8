"""Document fingerprints that follow the edit distance of texts.

An order MinHash: besides which word groups two texts share, it tells whether
they come in the same order.  Every group of three words, numbered among its
repeats, gets one hash.  The hash deals groups into slots; the two smallest of
a slot, put back into text order, make the slot's part of the fingerprint.

All work is done by built-in functions on arrays within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import WORD
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

GROUP_WORDS = 3
SLOT_BITS = 6  # 64 slots
PART_BITS = 26  # hash bits kept per slot: a part fits eight hexadecimal digits
PLACE_BITS = 24  # an array element holds a hash above and a place in the text below
FIRST_PLACE = -(1 << 63)  # the place of documents without an id


def _packed(value: Column, place: Column) -> Column:
    """A non-negative long of the hash's upper bits and a place in the text."""
    upper = F.shiftleft(F.shiftrightunsigned(value, PLACE_BITS + 1), PLACE_BITS)
    return upper.bitwiseOR(place.cast("long").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _slot_of(packed: Column) -> Column:
    return F.shiftright(packed, 63 - SLOT_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the text column ``text`` as an array ``name``.

    One number per slot in use: the slot, then a hash of its groups in text
    order.  Texts of fewer than three words are one group; a text without words,
    or null, has an empty fingerprint.
    """
    words, groups, ranked, lowest = (f"{name}_{x}" for x in ("words", "groups", "ranked", "lowest"))
    none = F.array().cast("array<long>")
    # Each step reads the one before at many places, so each is a column of its own.
    df = df.withColumn(words, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    first_words = F.sequence(F.lit(1), F.greatest(F.size(words) - (GROUP_WORDS - 1), F.lit(1)))
    hashed = F.transform(first_words, lambda i: _packed(F.xxhash64(F.slice(words, i, GROUP_WORDS)), i))
    df = df.withColumn(groups, F.sort_array(F.when(F.size(words) > 0, hashed).otherwise(none)))

    # Equal groups now stand together: number them by their distance to the first.
    same = lambda i: F.coalesce(_hash_of(F.get(groups, i)) == _hash_of(F.get(groups, i - 1)), F.lit(False))
    indexes = F.when(F.size(groups) > 0, F.sequence(F.lit(0), F.size(groups) - 1))
    df = df.withColumn(f"{name}_runs", F.filter(F.coalesce(indexes, F.array().cast("array<int>")), lambda i: ~same(i)))
    runs = f"{name}_runs"

    def numbered(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get(runs, run + 1), F.size(groups)) - 1
        value = lambda i: F.xxhash64(_hash_of(F.get(groups, i)), i - start)
        return F.transform(F.sequence(start, end), lambda i: _packed(value(i), _place_of(F.get(groups, i))))

    df = df.withColumn(ranked, F.sort_array(F.flatten(F.transform(runs, numbered))))
    low = lambda x, i: F.coalesce(_slot_of(F.get(ranked, i - 2)) != _slot_of(x), F.lit(True))
    df = df.withColumn(lowest, F.filter(ranked, low))

    def part(x: Column, i: Column) -> Column:
        following = F.get(lowest, i + 1)
        other = F.when(_slot_of(following) == _slot_of(x), following)
        swap = F.coalesce(_place_of(other) < _place_of(x), F.lit(False))
        value = F.when(swap, F.xxhash64(_hash_of(other), _hash_of(x))).otherwise(F.xxhash64(_hash_of(x), _hash_of(other)))
        opens = F.coalesce(_slot_of(F.get(lowest, i - 1)) != _slot_of(x), F.lit(True))
        return F.when(opens, F.shiftleft(_slot_of(x), PART_BITS).bitwiseOR(F.shiftrightunsigned(value, 64 - PART_BITS)))

    df = df.withColumn(name, F.filter(F.transform(lowest, part), lambda x: x.isNotNull()))
    return df.drop(words, groups, runs, ranked, lowest)


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots in use in either fingerprint that agree: 1 for equal
    texts and for two texts without words."""
    slots = lambda x: F.transform(x, lambda part: F.shiftright(part, PART_BITS))
    used = F.size(F.array_union(slots(a), slots(b)))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits per slot in use."""
    return F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 8, "0")), "")


def following_places(places: DataFrame) -> DataFrame:
    """``place`` and ``next_place``: the next larger one, or after the last the
    smallest.  ``places`` holds distinct values and other columns, which stay.

    Values are put in order within range partitions.  Only one row for each
    partition, its smallest value, meets in one task to link the partitions.
    """
    ranged = cut_lineage(places.repartitionByRange("place").withColumn("range", F.spark_partition_id()), "places")
    starts = ranged.groupBy("range").agg(F.min("place").alias("start"))
    order = Window.orderBy("range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    links = starts.select("range", F.coalesce(F.lead("start").over(order), F.min("start").over(everything)).alias("link"))
    within = F.lead("place").over(Window.partitionBy("range").orderBy("place"))
    linked = ranged.withColumn("within", within).join(F.broadcast(links), "range")
    return linked.withColumn("next_place", F.coalesce("within", "link")).drop("range", "within", "link")


def document_edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document of ``documents`` and an edited copy of it.

    The edited copy has its second half replaced by the beginning of the next
    document, by ascending id.  ``near_edited`` and ``near_next`` compare the
    document with its edited copy and with the next document.  Null texts count
    as empty.  Documents without an id come first; where several share an id,
    the smallest beginning and the smallest fingerprint stand for them as the
    next document.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        F.coalesce("doc_id", F.lit(FIRST_PLACE)).alias("place"), F.coalesce("text", F.lit("")).alias("text")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    order = following_places(docs.groupBy("place").agg(F.max(half).alias("half")))
    wanted = order.select(F.col("next_place").alias("place"), F.col("place").alias("for_place"), "half")
    heads = docs.join(wanted, "place").select("for_place", "place", F.left("text", F.col("half")).alias("head"))
    heads = heads.groupBy(F.col("for_place").alias("place")).agg(F.min("head").alias("head"), F.min("place").alias("next_place"))

    kept = F.left(F.col("text"), F.length("text") - half)
    edited = docs.join(heads, "place").select(
        "place", "next_place", "text", F.concat(kept, F.left(F.col("head"), half)).alias("edited")
    )
    marked = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "other")
    marked = marked.select(
        "place", "next_place", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "own", "other"
    )
    marked = cut_lineage(marked, "fingerprints")
    following = marked.groupBy(F.col("place").alias("next_place")).agg(F.min("own").alias("following"))
    return marked.join(following, "next_place").select(
        F.when(F.col("place") != FIRST_PLACE, F.col("place")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
