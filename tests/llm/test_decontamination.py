from __future__ import annotations

import random
import re

from odd_rows import no_documents, odd_documents, prose

from shelfwise.llm.decontamination import leaked_items


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(docs, items):
    """Every window of every item looked for at every word."""
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            if item is not None:
                windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, leaked = split(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    leaked |= found
        out.append((doc, len(words), len(hit), sorted(leaked)))
    return sorted(out, key=repr)


def found(docs, items):
    return sorted(map(tuple, leaked_items(docs, items).collect()), key=repr)


def test_equals_looking_for_every_window(spark):
    pick = random.Random(4)
    items = [(i, prose(i, pick.randrange(3, 40))) for i in range(60)]
    items += [(100, items[5][1]), (101, "Amber1, BASIN2! cedar3"), (102, "solo"), (103, "a b a b a b a b a b a b"), (5, "a second text")]
    rows = []
    for i in range(300):
        parts = [prose(1000 + i, pick.randrange(20))]
        for _ in range(pick.randrange(3)):
            words = pick.choice(items)[1].split()
            start = pick.randrange(len(words))
            parts += [pick.choice((" ", ", ", " -- ")).join(words[start : start + pick.randrange(1, 30)]).upper(), prose(pick.randrange(999), 2)]
        rows.append((i, " ".join(parts)))
    rows += [(400 + i, items[7][1]) for i in range(50)] + [(500, "b a " * 40), (501, "so lo solo")]
    docs, bench = (spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), (items, "item_id long, text string")))
    got = found(docs.repartition(5), bench)
    assert got == expected(rows, items)
    assert sum(n > 0 for _, _, n, _ in got) > 100


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(None, prose(2, 60)), (None, "other"), (21, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [("x", prose(2, 30)), ("y", None), ("z", " ,;"), (None, "one more"), ("w", "日本語 😀"), ("v", "More!")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    assert found(docs, bench) == expected(rows, items)
    assert leaked_items(no_documents(spark), bench).collect() == []
    assert found(docs, bench.limit(0)) == expected(rows, [])
