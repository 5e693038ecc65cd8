"""Documents that hold passages of a benchmark.

A benchmark item leaks where ten of its words in a row stand in a document; an item
with fewer words leaks as a whole.  Such a window can only occur where each of its
shingles of a few words occurs, so it is looked up by the rarest of them:

1. All occurrences of any benchmark shingle in the documents are listed.
2. Shingles are ordered by how often they occur there, rare ones first, and each
   window is left with its first.
3. Occurrences of that shingle give the places where the window would have to lie;
   those that reach over an end of the document are left out.
4. Each document compares its words at these places with those of the window.

Everything runs on built-in functions.  Only the shingles of the benchmark, eight
bytes each, meet every word of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

CAPITALS = "".join(map(chr, range(65, 91)))
# ASCII signs that are neither letters nor digits.
SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def plain_words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and signs beyond ASCII, with
    A-Z in lower case.  Null gives no words."""
    plain = F.trim(F.translate(text, SEPARATORS + CAPITALS, " " * len(SEPARATORS) + CAPITALS.lower()))
    return F.when(plain != "", F.split(plain, " +")).otherwise(F.array().cast("array<string>"))


def shingle(words: Column, at: Column, width: int) -> Column:
    """Hash of ``width`` words from place ``at`` (from 0)."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``window, n, text, items``: each different window, its number of words and
    the sorted ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - length, F.lit(0))
    starts = words.where("item is not null and size(words) > 0").withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    windows = starts.select("item", F.slice("words", F.col("start") + 1, F.lit(length)).alias("of_window"))
    windows = windows.groupBy(F.array_join("of_window", " ").alias("text")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    return windows.select(F.xxhash64("text").alias("window"), F.size(F.split("text", " ")).alias("n"), "text", "items")


def window_shingles(windows: DataFrame, width: int) -> DataFrame:
    """``window, n, offset, width, token`` for every shingle of every window.
    Windows with fewer words are one shingle."""
    words = windows.select("window", "n", F.split("text", " ").alias("words"), F.least("n", F.lit(width)).alias("width"))
    places = words.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("width"))))
    token = F.coalesce(*[F.when(F.col("width") == w, shingle(F.col("words"), F.col("offset"), w)) for w in range(1, width + 1)])
    return places.select("window", "n", "offset", "width", token.alias("token"))


def leaked_items(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for each row of ``docs``: how many words it
    has, how many of them lie in a passage of the benchmark, and the sorted ids, as
    text, of the items whose windows it holds.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  Null texts have no
    words; items without an id or a word leak nowhere.  Items that share an id count
    as one with the windows of all.  Rows of ``docs`` are judged one by one, whatever
    ids repeat.  A very long text is one row of a task, with a few times its size.
    """
    windows = cut_lineage(item_windows(items, length), "windows")
    shingles = cut_lineage(window_shingles(windows, width), "window-shingles")
    widths = [r["width"] for r in shingles.select("width").distinct().orderBy("width").collect()]  # `width` at most

    # Texts without an id are told apart by a hash; equal keys only add places to compare.
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64("text")).alias("key")
    words = docs.select(key, plain_words(docs["text"]).alias("words"))
    placed = words.select("key", "words", F.posexplode_outer("words").alias("place", "word"))
    tokens = [shingle(F.col("words"), F.col("place"), w) for w in widths]
    token = F.explode(F.array(*tokens)) if len(tokens) > 1 else tokens[0] if tokens else F.lit(None).cast("long")
    placed = placed.select("key", F.size("words").alias("n_words"), "place", token.alias("token"))
    found = cut_lineage(placed.join(shingles.select("token").distinct(), "token"), "shingle-places")

    rarity = found.groupBy("token").agg(F.count("*").alias("times"))
    first = F.min(F.struct("times", "token", "offset")).alias("first")
    rarest = shingles.join(rarity, "token").groupBy("window", "n").agg(first)
    rarest = rarest.select("window", "n", "first.token", "first.offset")
    start = F.col("place") - F.col("offset")
    places = found.join(rarest, "token").where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
    places = places.select("key", start.alias("start"), "window").distinct()
    places = places.join(windows, "window").groupBy("key").agg(F.collect_list(F.struct("start", "n", "text", "items")).alias("places"))
    places = cut_lineage(places, "window-places")

    # Places grow with the corpus, so texts are always moved to them.
    rows = docs.select("doc_id", key, "text").join(places.hint("merge"), "key", "left")
    rows = rows.select("doc_id", plain_words(F.col("text")).alias("words"), "places")
    same = lambda p: F.array_join(F.slice("words", p["start"] + 1, p["n"]), " ") == p["text"]
    rows = rows.select("doc_id", F.size("words").alias("n_words"), F.filter("places", same).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1)))
    leaked = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return rows.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(leaked, F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    found = leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
