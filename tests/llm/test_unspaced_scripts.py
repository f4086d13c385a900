"""Benchmark passages in scripts written without spaces, and with punctuation beyond ASCII."""

from __future__ import annotations

from dagledger.llm.decontamination import benchmark_overlaps


def test_passages_without_spaces(spark):
    items = [
        "水在标准大气压下的沸点是多少摄氏度？请说明理由。", "日本で一番高い山は何ですか、その高さも答えてください。",
        "ประเทศไทยมีกี่จังหวัดและเมืองหลวงคืออะไร", "which of these — rivers, lakes or seas — holds “most” of the fresh water on earth today",
    ]
    texts = [
        "前文很长。" + items[0].replace("？", "?") + "后文", "これは" + items[1], "ข้อความ" + items[2] + "อื่น",
        'x which of these rivers lakes or seas holds "most" of the fresh water on earth today', "今天天气很好，我们去公园散步吧，然后回家吃饭。",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert (got[0, 0].first_word, got[0, 0].equal_words) == (4, 22) and got[3, 3].equal_words == 16
