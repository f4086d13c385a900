"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.functions.binding import bound
from dagledger.llm.joins import beside_texts, with_values
from dagledger.session import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes the much faster built-in way."""
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(letters)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line with a key of ``min_chars`` or more: its document, position and key hash."""
    # The lines become a column first: rows made from a long text must not carry the text, nor hash it again.
    texts = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.split(ascii_lower(F.col("text")), "\n").alias("lines")
    )
    lines = texts.select("doc_id", "text_hash", F.posexplode("lines").alias("line", "raw"))
    key = F.btrim("raw", F.lit(WHITE_SPACE))
    return lines.where(F.char_length(key) >= min_chars).select("doc_id", "text_hash", "line", F.xxhash64(key).alias("key"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in ``min_docs`` or more documents from all but one of them.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. Keys of at least ``min_chars`` characters that at least
    ``min_docs`` different ``doc_id`` hold lose all their lines except in the
    largest of these documents. The other lines stay in order.

    Returns all columns of ``docs`` with the new ``text``, and ``n_lines`` (before
    dropping) and ``n_dropped``; existing columns of these names are replaced. A
    null or empty text has one empty line and becomes empty. Rows without
    ``doc_id`` are returned whole and support no line. Repeated rows count as one
    document and all get the same result.
    """
    lines = _long_lines(docs.select("doc_id", "text"), min_chars)
    holders = lines.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    shared = staged(holders.where(F.col("n") >= min_docs).select("key", "keeper"), "shared-lines")
    dropped = (
        lines.join(shared, "key")
        .where("doc_id <> keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped_lines"))
        .select(F.struct("doc_id", "text_hash").alias("dropped_from"), "dropped_lines")
    )
    losses = beside_texts(staged(dropped, "dropped-lines"))
    text, positions = docs["text"], losses["dropped_lines"]
    joined = docs.join(
        losses, F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(text).alias("text_hash")) == losses["dropped_from"], "left"
    )
    all_lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    values = {
        "text": F.when(positions.isNull(), F.coalesce(text, F.lit(""))).otherwise(bound(all_lines, without_dropped)),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.coalesce(F.size(positions), F.lit(0)).cast("long"),
    }
    return with_values(joined, docs, values)
