"""Token counts of long texts without blanks, against the tokenizer applied to the whole text."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dagledger.llm import token_counts


@pytest.fixture
def counter(monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 20)
    return token_counts._Counter(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))


def test_seams_never_divide_a_token(counter):
    made = random.Random(4)
    signs = ["a", "B", "7", "½", "'s", "'", "'ll", "é", "é", "語", "。", "{", '":', "<|endoftext|>", "<|", "|>", "\n", " ", "‍", "😀"]
    texts = ["".join(made.choices(signs, k=made.randrange(300))) for _ in range(3000)]
    assert counter.alone(texts).tolist() == [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert all("".join(counter.stretches(t)) == t for t in texts)
    assert max(len(list(counter.stretches(t))) for t in texts) > 10


def test_long_unspaced_texts(spark):
    made = random.Random(5)
    data = json.dumps([{"id": made.random(), "n": made.randrange(99)} for _ in range(20_000)], separators=(",", ":"))
    chinese = "".join(made.choices("数据处理系统很大。，", k=300_000))
    texts = [data, f"two {data} and", chinese, "x" * 150_000]
    file = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = Tokenizer.from_file(file)
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file)
    assert dict(got.select("doc_id", "n_tokens").collect()) == {i: len(whole.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}
