"""Near-duplicate documents by the overlap of their word shingles.

A document's sketch is the smallest hashes of its shingles under one hash
function.  Inverted lists over the sketches propose pairs, the sketch of a
pair's union estimates their similarity, and full sets confirm it.

Two documents that share most shingles almost surely have two neighbouring
hashes in common, so lists are keyed by pairs of neighbours.  With 32 hashes and
a similarity of 0.8 they have some twenty keys in common, and fewer than four
with a chance below 1e-6; where the sketches hold the whole sets, the least number
is certain.  So each document can stay out of its three longest lists: two that are
alike still meet in their rarest common one.  This leaves out most documents that
only share a passage, and most members of the lists that a template fills.

Groups of copies are never expanded into all pairs.  Equal sets become one
class.  Each list first compares its members with its most typical one, then with
a random one; after that only members that are not connected yet are compared
with each other.  Members of long lists, which a common template fills, meet by
their rarest hashes instead: a likely pair always has one of those in common.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import shingle_sets
from shelfwise.llm.texts import text_slices
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
LISTED = 32  # hashes of a sketch that make list keys
SPARED = 3  # longest lists that a class stays out of, at a similarity of 0.8 or more
SKETCH = 160  # hashes that estimate similarities; with fewer, copies of copies all look alike
ERRORS = 5  # standard errors that an estimate may lie below the truth
CENTRES = 3  # that a class is compared with in a round
LONG_LIST = 200
BLOCK = 1000  # members of a list that meet in one join key
NO_ID = -(1 << 63)  # stands for a null id


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc, n, set_key, sketch`` for each row of ``doc, text``: the size of its
    shingle set, a digest of the whole set, and the set's smallest hashes."""

    def sketch(batches):
        for batch in batches:
            sizes, keys, lowest = [], [], []
            for texts in text_slices(batch.column(1).to_pylist()):
                for shingles in shingle_sets(texts, words):
                    sizes.append(len(shingles))
                    keys.append(hashlib.blake2b(shingles, digest_size=16).digest())
                    lowest.append((shingles[:SKETCH] >> 32).astype("int32"))  # keeps the order
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys), pa.array(lowest, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["doc", "n", "set_key", "sketch"])

    return docs.mapInArrow(sketch, "doc long, n long, set_key binary, sketch array<int>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc`` and its whole set of shingle hashes as an array."""

    def sets(batches):
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1).to_pylist()):
                found = pa.array(shingle_sets(texts, words), pa.list_(pa.int64()))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), found], names=["doc", "shingles"])
                at += len(texts)

    return docs.mapInArrow(sets, "doc long, shingles array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by the smallest hashes of their union."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def least_estimate(union: Column, percent: int, hashes: int = SKETCH) -> Column:
    """The least estimate by so many hashes of a pair that is similar enough, whose
    union has at most this size.  Sketches that hold more of it err less; one hash is
    slack."""
    share = percent / 100
    missing = F.greatest(1 - hashes / union, F.lit(0.0))
    return share - ERRORS * F.sqrt(missing * (share * (1 - share) / hashes)) - 1 / hashes


def likely(n: tuple[Column, Column], sketches: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets of these sizes and sketches may be similar enough."""
    union = (n[0] + n[1]) / (1 + percent / 100)
    least = least_estimate(union, percent)
    # Quicker than the estimate, and never below it.
    bound = lambda a, b: F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))
    # The first hashes alone rule out most pairs.
    first = bound(*(F.slice(s, 1, LISTED) for s in sketches)) >= least_estimate(union, percent, LISTED)
    return similar_sizes(*n, percent) & first & (bound(*sketches) >= least) & (estimate(*sketches) >= least)


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def spared_lists(n: Column, percent: int) -> Column:
    """How many of its longest lists a set of this size can do without.

    Of a union of u hashes, at most the share that is not common is missing in one
    set, and each such hash parts two pairs of neighbours; the rest is in common."""
    if percent < SIMILARITY_PERCENT:
        return F.lit(0)
    common = F.floor(n * (2 * percent - 100) / 100) - 1
    return F.least(F.greatest(common - 1, F.lit(0)), F.lit(SPARED))


def shared_keys(postings: DataFrame) -> DataFrame:
    """Postings whose key another class has too, with their list's ``length``."""
    lengths = postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    return postings.join(lengths, "key")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough."""
    pairs = cut_lineage(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    sets = full_sets(docs.join(wanted, "doc", "left_semi").select("doc", "text"), words)
    sets = sets.groupBy("doc").agg(F.min("shingles").alias("shingles"))  # one shuffle serves both joins
    first, second = (sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return pairs.join(first, "a").join(second, "b").where(100 * common >= percent * either).select("a", "b")


def with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each class's ``group``: its component, or itself while it has no links."""
    found = groups.select(F.col("node").alias("class"), "component")
    return members.join(found, "class", "left").withColumn("group", F.coalesce("component", "class")).drop("component")


def rarest_hashes(classes: DataFrame, percent: int) -> DataFrame:
    """Lists ``key, class`` in which all likely pairs of ``class, n, sketch``
    meet, with the keys ``before`` each one in its class.

    A likely pair has at least the share :func:`least_estimate` of either sketch
    in common.  With all hashes in one order, rare ones first, its first common
    hash therefore has no more than the remaining share of a sketch before it.
    """
    size = F.size("sketch")
    common = F.ceil(size * least_estimate(F.col("n") / (percent / 100), percent) - 1e-9).cast("int")
    hashes = classes.select("class", size.alias("size"), (size - common + 1).alias("first"), F.explode("sketch").alias("key"))
    shared = hashes.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    ordered = F.array_sort(F.collect_list(F.struct("length", "key")))
    own = hashes.join(shared, "key").groupBy("class", "size", "first").agg(ordered["key"].alias("keys"))
    # Hashes that no other sketch has come before all these.
    left = F.greatest(F.col("first") - (F.col("size") - F.size("keys")), F.lit(0))
    at = own.select("class", "keys", F.posexplode(F.slice("keys", F.lit(1), left)).alias("at", "key"))
    return at.select(F.col("key").cast("long").alias("key"), "class", F.slice("keys", F.lit(1), F.col("at")).alias("before"))


def mixed_lists(grouped: DataFrame) -> DataFrame:
    """The lists of ``key, class, group`` that hold more than one group, with
    their ``size`` and their largest group ``main``."""
    parts = grouped.groupBy("key", "group").agg(F.count("*").alias("part"))
    lists = parts.groupBy("key").agg(
        F.sum("part").alias("size"), F.max_by("group", F.struct("part", "group")).alias("main"), F.count("*").alias("groups")
    )
    return lists.where("groups > 1").drop("groups")


def likely_pairs(grouped: DataFrame, mixed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All likely pairs ``a, b`` of different groups that meet in a mixed list and
    have no key ``before`` it in common, as they met there already."""
    blocks = mixed.select("key", "main", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    sides = cut_lineage(grouped.join(blocks, "key").join(classes.select("class", "n", "sketch"), "class"), "open-lists")
    # Few rows make many pairs, so a fixed number of tasks shares them.
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = sides.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    left = left.repartition(tasks, "key", "block").alias("l")
    # One of the two is outside the largest group.
    right = sides.where("group != main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    pair = lambda c: (F.col(f"l.{c}"), F.col(f"r.{c}"))
    found = left.join(
        right,
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.block") == F.col("r.block"))
        & (F.col("l.group") != F.col("r.group"))
        & ((F.col("l.group") == F.col("l.main")) | (F.col("l.class") < F.col("r.class")))
        & similar_sizes(*pair("n"), percent)
        & ~F.arrays_overlap(*pair("before"))
        & likely(pair("n"), pair("sketch"), percent),
    )
    return found.select(F.least(*pair("class")).alias("a"), F.greatest(*pair("class")).alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id reachable over
    links.  A text with fewer words than a shingle counts as one shingle; a text
    without words, or null, is linked with nothing.  Ids should be unique: rows
    that share one may count as linked.  Rows without an id are taken as one
    smallest id.
    """
    docs = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    sketched = cut_lineage(sketch_documents(docs, words), "sketches")
    classes = sketched.where("n > 0").groupBy("set_key").agg(
        F.min("doc").alias("class"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = cut_lineage(classes, "set-classes")

    keys = F.least(F.size("sketch"), F.lit(LISTED)) - 1
    neighbours = F.transform(F.sequence(F.lit(1), keys), lambda i: F.xxhash64(F.get("sketch", i - 1), F.get("sketch", i)))
    spared = spared_lists(F.col("n"), percent).cast("int").alias("spared")
    postings = classes.where("n > 1").select("class", spared, F.explode(neighbours).alias("key"))
    longest = Window.partitionBy("class").orderBy(F.desc("length"), "key")
    listed = shared_keys(postings).withColumn("place", F.row_number().over(longest)).where("place > spared")
    listed = cut_lineage(listed.select("class", "key"), "lists")

    # A typical member has its hashes in long lists: edits bring in rare ones.
    typical = F.sum(F.log("length")).over(Window.partitionBy("class"))
    members = cut_lineage(shared_keys(listed).select("class", "key", typical.alias("typical")), "members")
    # Only these are compared from here on.
    listed_classes = members.select("class").distinct()
    compared = cut_lineage(classes.join(listed_classes, "class", "left_semi").select("class", "n", "sketch"), "compared")

    # Compare each list's members with its most typical one, then those that are
    # left with a member that differs from list to list.
    links = compared.select(F.col("class").alias("a"), F.col("class").alias("b")).limit(0)
    for centre in (F.struct(F.round("typical", 6), -F.col("class")), F.xxhash64("class", "key")):
        groups = cut_lineage(connected_components(links), "groups")
        grouped = with_groups(members, groups)
        centres = grouped.groupBy("key").agg(F.max_by(F.struct("class", "group"), centre).alias("centre"))
        stars = grouped.join(centres, "key").where(F.col("group") != F.col("centre.group"))
        # A class tries the few centres that it has most keys in common with.
        stars = stars.groupBy(F.col("class"), F.col("centre.class").alias("other")).agg(F.count("*").alias("common"))
        nearest = Window.partitionBy("class").orderBy(F.desc("common"), "other")
        stars = stars.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= CENTRES)
        ends = (F.col("class"), F.col("other"))
        stars = stars.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
        first, second = (
            compared.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"
        )
        pair = lambda c: (F.col(f"{c}_a"), F.col(f"{c}_b"))
        stars = stars.join(first, "a").join(second, "b").where(likely(pair("n"), pair("sketch"), percent)).select("a", "b")
        links = confirmed(stars, docs, words, percent).union(groups.select("node", "component"))
    groups = cut_lineage(connected_components(links), "groups")

    # What is not connected yet meets in lists that hold more than one group:
    # in short ones as they are, in long ones by its rarest hashes.
    nothing = F.array().cast("array<int>").alias("before")
    grouped = with_groups(members, groups).select("key", "class", "group", nothing)
    mixed = cut_lineage(mixed_lists(grouped), "mixed-lists")
    rest = likely_pairs(grouped, mixed.where(F.col("size") <= LONG_LIST), compared, percent)
    crowded = grouped.join(mixed.where(F.col("size") > LONG_LIST), "key", "left_semi").select("class").distinct()
    rare = rarest_hashes(cut_lineage(compared.join(crowded, "class", "left_semi"), "crowded"), percent)
    grouped = cut_lineage(with_groups(rare, groups).select("key", "class", "group", "before"), "rare-lists")
    rest = rest.union(likely_pairs(grouped, mixed_lists(grouped), compared, percent)).distinct()
    links = confirmed(rest, docs, words, percent).union(groups.select("node", "component"))
    components = connected_components(links)

    of_set = classes.join(components, classes["class"] == components["node"], "left")
    of_set = of_set.select("set_key", F.coalesce("component", "class").alias("component"))
    found = sketched.join(of_set, "set_key", "left")
    with_id = lambda c: F.when(c != NO_ID, c)
    return found.select(
        with_id(F.col("doc")).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        with_id(F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))).alias("component_id"),
    )


def document_groups(spark: SparkSession, tables_dir: str, words: int = 2) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table; the document with
    the smallest id of each group is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
