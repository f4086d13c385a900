"""Random keys of every encoding among ordinary words; all keys are made up."""

from __future__ import annotations

import random
import string
from collections import Counter

from dagledger.llm.secret_scan import find_secrets

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ALPHABETS = {
    "base32": UPPER + "234567", "lower base32": LOWER + "234567", "base36": UPPER + DIGITS, "lower base36": LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/", "url base64": UPPER + LOWER + DIGITS + "-_", "upper hex": DIGITS + "ABCDEF",
}
WORDS = (
    "the of and to in is that for it was on are as with his they at be this from have or by one had not but what all were when "
    "your can said there use an each which she do how their if will up other about out many then them these so some her would "
    "make like him into time has look two more write go see number no way could people my than first water been call who oil "
    "its now find long down day did get come made may part system because between another thought without children through"
).split()


def test_random_keys_of_every_encoding(spark):
    rng = random.Random(8)
    rows, made = [], []
    for name, letters in ALPHABETS.items():
        for size in (20, 24, 32, 40, 64):
            for _ in range(60):
                before = " ".join(rng.choice(WORDS) for _ in range(120))
                key = "".join(rng.choice(letters) for _ in range(size))
                rows.append((len(rows), f"{before} {key} {rng.choice(WORDS)}"))
                made.append((name, size))
    found = Counter()
    for row in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[made[row.doc_id]] += any(s.kind == "random" for s in row.spans)
    missed = {case: n for case in dict.fromkeys(made) if (n := found[case]) < 48}
    assert not missed
