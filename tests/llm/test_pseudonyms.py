"""All personal data here is made up for the tests."""

from __future__ import annotations

import datetime
import re

from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from shelfwise.llm.pseudonyms import permute, pseudonymize

VALUES = {
    "card": ["4785380592391139", "4111 1111 1111 1111", "5500-0000-0000-0004"],
    "phone": ["+1 (521) 555-6210", "(279) 555-0216", "+49 30 1234 5678", "+1 (017) 555-7713", "+12125550134",
              "+1 212 555 0134", "+7 495 123-45-67", "+33 1 42 68 53 00", "212 555 0134", "+44 (0)20 7946 0958"],
    "ssn": ["219-09-9999"],
    "date": ["1984-02-29", "31.12.1999", "12/31/1999", "25/12/2020"],
    "address": ["8.196.197.208", "255.255.255.255"],
}
KEPT = [
    "4785380592391138",  # fails its check digit
    "666-12-1234",
    "2021-13-40",
    "300.1.2.3",
    "1.2.3.4.5",
    "version 12.5 of 2024, 1,000,000 rows",
]


def shape(text):
    return re.sub(r"\d", "9", text)


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonymize(docs, key).orderBy("doc_id").collect()]


def luhn_valid(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_valid_values_keep_their_format(spark):
    values = [v for group in VALUES.values() for v in group]
    new = replaced(spark, values)
    for old, found in zip(values, new):
        assert found != old
        if old not in VALUES["address"]:
            assert shape(found) == shape(old)
    cards = dict(zip(values, new))
    assert all(luhn_valid(cards[v]) for v in VALUES["card"])
    assert all(max(map(int, cards[v].split("."))) < 256 for v in VALUES["address"])


def test_equal_values_stay_linked_and_all_else_stays(spark):
    value, mail, secret = "8.196.197.208", "né.19@mail5.example.org", "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"
    texts = [f"From {value}, {mail}.", f'{value}\n token = "{secret}" {mail}', *KEPT]
    first, second, *kept = replaced(spark, texts)
    assert kept == KEPT
    new_value, new_mail = re.fullmatch(r"From ([\d.]+), (\S+@example\.com)\.", first).groups()
    assert re.fullmatch(re.escape(new_value) + r'\n token = "([0-9a-f]{40})" ' + re.escape(new_mail), second)
    assert secret not in second
    assert replaced(spark, texts, "other key")[0] != first


def test_permutation_hits_every_pair_once(spark):
    grid = spark.range(0, 7 * 12).select(F.floor(F.col("id") / 12).alias("a"), (F.col("id") % 12).alias("b"))
    moved = grid.select(permute("k", "x", F.col("a"), F.lit(7), F.col("b"), F.lit(12)).alias("s")).select("s.a", "s.b")
    assert sorted(map(tuple, moved.collect())) == [(a, b) for a in range(7) for b in range(12)]


def test_odd_rows_stay_whole(spark):
    docs = odd_documents(spark)
    assert sorted(map(str, pseudonymize(docs, "k").collect())) == sorted(map(str, docs.collect()))
    assert pseudonymize(docs, "k").columns == docs.columns
    assert pseudonymize(no_documents(spark), "k").collect() == []


def test_secrets_under_names_in_any_case(spark):
    secret = "9233A8EC00F14B7D9233A8EC00F14B7D"
    for text in replaced(spark, [f'{name} = "{secret}"' for name in ("TOKEN", "Password", "api_key")]):
        assert re.fullmatch(r'\w+ = "[0-9a-f]{32}"', text)


def test_days_first_stay_apart_from_months_first(spark):
    days = [f"{d}/{m:02}/{y}" for y in (1900, 2000, 2099) for m in range(1, 13) for d in range(13, 29)]
    new = replaced(spark, days)
    assert len(set(new)) == len(days) and new != days
    for day, month, year in (map(int, n.split("/")) for n in new):
        assert datetime.date(year, month, day) and day > 12 and 1900 <= year <= 2100


def test_dates_of_timestamps(spark):
    (new,) = replaced(spark, ["at 2021-03-04T12:00:00Z"])
    assert re.fullmatch(r"at \d{4}-\d\d-\d\dT12:00:00Z", new) and "2021-03-04" not in new


def test_secrets_in_settings_json_and_headers(spark):
    secret, password = "9233A8EC00F14B7D9233A8EC00F14B7D", "Blue.Kettle!42@night"
    forms = [
        '{{"token": "{}"}}', "secret_key = {}", "AWS_SECRET_ACCESS_KEY={}", "apikey={}", "api-key: {}",
        "Authorization: Bearer {}", "password = '{}'", "Passwd: {}.",
    ]
    for form in forms:
        for value, new in zip((secret, password), replaced(spark, [form.format(secret), form.format(password)])):
            before, after = form.format("|").split("|")
            assert new.startswith(before) and new.endswith(after) and len(new) == len(form.format(value))
            assert re.fullmatch("[0-9a-f]+", new[len(before) : len(new) - len(after)])


def test_plain_words_after_names_of_secrets_stay(spark):
    texts = ["Password: internationalization", "the secret: Unbelievableness.", "token: short", "bearer of unquestionableness"]
    assert replaced(spark, texts) == texts
