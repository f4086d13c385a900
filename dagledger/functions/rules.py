"""Generic text rules: literal markers and allow/deny patterns, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_markers(text: Column, markers: list[str], mode: str = "any") -> Column:
    """Whether ``text`` holds the literal ``markers``: ``any``, ``all`` or ``none`` of them.

    A plain substring test: a marker inside a comment counts.
    """
    tests = [F.coalesce(text.contains(m), F.lit(False)) for m in markers]
    if not tests:
        return F.lit(mode != "any")
    combined_any = tests[0]
    combined_all = tests[0]
    for t in tests[1:]:
        combined_any = combined_any | t
        combined_all = combined_all & t
    if mode == "any":
        return combined_any
    if mode == "all":
        return combined_all
    if mode == "none":
        return ~combined_any
    raise ValueError(f"mode must be any, all or none, not {mode!r}")


def broken_rules(text: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Names of the rules ``text`` breaks, in rule order (an empty array when none).

    Each rule is (name, kind, pattern): kind ``allow`` is broken when the whole
    text does not match the Java regular expression (anchor with ``\\z`` for
    the true end of text), kind ``deny`` when it matches anywhere. A NULL text
    breaks every allow rule and no deny rule.
    """
    checks = []
    for name, kind, pattern in rules:
        matched = F.coalesce(text.rlike(pattern), F.lit(False))
        if kind == "allow":
            checks.append(F.when(~matched, F.lit(name)))
        elif kind == "deny":
            checks.append(F.when(matched, F.lit(name)))
        else:
            raise ValueError(f"rule kind must be allow or deny, not {kind!r}")
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
