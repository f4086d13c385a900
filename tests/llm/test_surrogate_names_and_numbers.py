"""Whole names, numbers that are no personal data, and classes of numbers that are full. All data are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dagledger.llm.surrogates import _number_surrogate, replace_personal_data

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize(
    ("name", "parts"),
    [
        ("Mr McDonald", ["Mc", "Donald"]), ("Mr O'Brien", ["Brien"]), ("Dr Anna Smith", ["Anna", "Smith"]), ("Mr John Fitzgerald Kennedy", ["John", "Fitz", "Kennedy"]),
        ("Prof. J. R. Tolkin", ["J.", "R.", "Tolkin"]), ("Herr Dr. Jean-Luc van der Berg", ["Jean", "Luc", "Berg"]), ("Miss D’Arcy", ["Arcy"]),
    ],
)
def test_no_part_of_a_titled_name_stays(spark, name, parts):
    (row,) = replace_personal_data(spark.createDataFrame([(1, f"here {name} is, with {name.split()[-1]}.")], SCHEMA), "k").collect()
    title = re.match(r"(?:(?:Mr|Dr|Prof|Herr|Miss)\.? )+", name)[0]
    assert row.text.startswith(f"here {title}") and row.text.endswith(".")
    assert not [p for p in parts if re.search(rf"\b{re.escape(p)}", row.text.removeprefix(f"here {title}"))]


def test_numbers_that_are_no_personal_data_stay(spark):
    texts = ["+100 points, +12 and +1 000", "at 1764547200123 ms", "order 4111 1111 1111 1112", "4111111111111112 and a@b.de"]
    rows = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA), "k").collect()}
    assert [rows[k].text for k in range(3)] == texts[:3] and [rows[k].n_replaced for k in range(4)] == [0, 0, 0, 1]
    assert rows[3].text.startswith("4111111111111112 and ") and "a@b" not in rows[3].text


def test_number_surrogates_are_a_permutation(spark):
    phones = spark.range(10**5).select(F.lit("phone").alias("kind"), F.concat(F.lit("49"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("identity"))
    ips = spark.range(70_000).select(F.lit("ip").alias("kind"), F.concat(F.lit("10."), (F.col("id") / 65536).cast("int"), F.lit("."), (F.col("id") / 256 % 256).cast("int"), F.lit("."), (F.col("id") % 256)))
    got = phones.union(ips).select("kind", _number_surrogate(F.col("kind"), F.col("identity"), "k").alias("new"))
    counts = {r.kind: r for r in got.groupBy("kind").agg(F.count_distinct("new").alias("n"), F.min(F.length("new")).alias("low"), F.max(F.length("new")).alias("high")).collect()}
    assert (counts["phone"].n, counts["ip"].n) == (10**5, 70_000)
    assert (counts["phone"].low, counts["phone"].high) == (7, 7)


def test_full_classes_of_numbers_and_addresses_end(spark):
    texts = [f"+{k} and {c}@b.co" for k, c in zip(range(100, 200), "abcdefghijklmnopqrstuvwxyz" * 4)]
    texts += [f"+{4900000 + k}" for k in range(300)] + [f"x@{c}.co" for c in "abcdefghijklmnopqrstuvwxyz"]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA), "k").orderBy("doc_id").collect()]
    assert all(new.startswith(old.split(" ")[0]) for new, old in zip(got[:100], texts))
    mails = {t.split(" and ")[-1] for t in got if "@" in t}
    assert len(mails) == 51 and not mails & {t.split(" and ")[-1] for t in texts}
    assert len({*got[100:400]}) == 300


def test_card_surrogates_have_a_valid_check_digit(spark):
    (row,) = replace_personal_data(spark.createDataFrame([(1, "4111-1111-1111-1111")], SCHEMA), "k").collect()
    digits = [int(c) for c in row.text if c != "-"][::-1]
    assert row.text != "4111-1111-1111-1111" and re.fullmatch(r"4\d{3}(-\d{4}){3}", row.text)
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_no_rows(spark):
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "k").count() == 0
