"""Small made-up tables with the odd rows every operator must take."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord grove hollow inlet jetty knoll lagoon marsh nook".split()

# The extra columns bear names that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, n_tokens long, key string"


def prose(seed: int, words: int) -> str:
    """Repeatable invented prose."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def odd_documents(spark):
    """Null and empty texts, white space only, one very long word, one long
    text, symbols, other scripts, copies, a repeated row and null columns."""
    texts = [
        None,
        "",
        " \t\n ",
        "a" * 3000,
        prose(1, 4000),
        "€ 12,50 — naïve Straße x　日本語 😀\x1c! it's I'LL 'tis  two   three \n\n four",
        "<|endoftext|> inside a text <|startoftext|>",
        prose(2, 60),
        prose(2, 60),
        prose(3, 60),
    ]
    rows = [(i * 3, t, "en", "s", 0, 5, 6, "k") for i, t in enumerate(texts)]
    rows += [rows[7], (100, "one more", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
