"""Repair of damaged conversations with the cheapest edits.

A conversation is well formed if an optional system turn is followed by pairs of a
user's and an assistant's turn. Turns are kept, given another role, deleted or
inserted; dynamic programming over the turns finds the cheapest edits for each of
the four states that a well-formed beginning can be in, and among equally cheap ones
the first in alphabetical order.

The edits of all states are lists that share their beginnings: each edit is a node
that points to the one before it, and to those 2, 4, 8 ... places before. Nodes also
hold a hash of all edits up to them, so that two lists are compared by searching for
the end of their common beginning. Once all states agree on the edits of a stretch,
its turns are given out and forgotten: a conversation of any length streams through
its task in little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States of the turns given out so far: none yet, system, user, assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
#: The turn that must follow each state, and the state after it.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Turns that may wait for the states to agree before that is checked.
_WAITING = 1024
_PRIME = (1 << 61) - 1
_BASE = 0x5DEECE66D1234567 % _PRIME


class Edits:
    """A list of edits: the last one, and the lists that end 1, 2, 4, 8 ... places before it."""

    __slots__ = ("before", "hash", "letter", "length")

    def __init__(self, rest: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.length = rest.length + 1 if rest else 0
        self.hash = (rest.hash * _BASE + ord(letter)) % _PRIME if rest else 0
        self.before = [rest] if rest else []
        for power in range(self.length.bit_length() - 1 if rest else 0):
            self.before.append(self.before[power].before[power])

    def first(self, length: int) -> Edits:
        """The list of the first ``length`` edits."""
        at = self
        while at.length > length:
            at = at.before[(at.length - length).bit_length() - 1]
        return at

    def __lt__(self, other: Edits) -> bool:
        """Alphabetical order: compares the edits after the longest common beginning."""
        common = min(self.length, other.length)
        a, b = self.first(common), other.first(common)
        differ = None
        if a.hash != b.hash:
            for power in reversed(range(len(a.before))):
                if power < len(a.before) and a.before[power].hash != b.before[power].hash:
                    a, b = a.before[power], b.before[power]
            differ = a, b
            a, b = a.before[0], b.before[0]
        # Equal hashes are no proof: go back to where both are one list, and note earlier differences.
        while a is not b:
            if a.letter != b.letter:
                differ = a, b
            a, b = a.before[0], b.before[0]
        return differ[0].letter < differ[1].letter if differ else self.length < other.length

    def letters(self) -> list[str]:
        found, at = [], self
        while at.length:
            found.append(at.letter)
            at = at.before[0]
        return found[::-1]


def shared_beginning(lists: list[Edits]) -> Edits:
    """The longest list that all ``lists`` begin with."""
    shared = lists[0]
    for other in lists[1:]:
        common = min(shared.length, other.length)
        a, b = shared.first(common), other.first(common)
        while a is not b:
            power = len(a.before) - 1
            while power and a.before[power] is b.before[power]:
                power -= 1
            a, b = a.before[power], b.before[power]
        shared = a
    return shared


def without_beginning(lists: list[Edits], length: int) -> list[Edits]:
    """The same lists without their first ``length`` edits, which they share, as they share all else."""
    copies = {}
    root = Edits()

    def copy(edits: Edits) -> Edits:
        missing = []
        while edits.length > length and edits not in copies:
            missing.append(edits)
            edits = edits.before[0]
        new = root if edits.length == length else copies[edits]
        for old in reversed(missing):
            new = copies[old] = Edits(new, old.letter)
        return new

    return [copy(edits) for edits in lists]


class Repair:
    """Finds the cheapest edits of one conversation whose turns come one after the other."""

    def __init__(self, give: Callable[[str, str, str], None]):
        """``give`` takes each edit in order with the role and text that it leaves."""
        self._give = give
        self._best = {EMPTY: (0, Edits())}
        self._turns = deque()
        self._state = EMPTY
        self._insert()

    def _insert(self) -> None:
        """Reach states by inserted turns where that is cheaper; two inserted turns lead to every state that can be reached so."""
        for _ in range(2):
            for state, (cost, edits) in list(self._best.items()):
                self._offer(self._best, NEXT[state][1], cost + INSERT_COST, edits, INSERT)

    @staticmethod
    def _offer(best: dict, state: int, cost: int, edits: Edits, letter: str) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            edits = Edits(edits, letter)
            if known is None or cost < known[0] or edits < known[1]:
                best[state] = (cost, edits)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        best = {}
        for state, (cost, edits) in self._best.items():
            self._offer(best, state, cost + DELETE_COST, edits, DELETE)
            if must_go:
                continue
            cost += TRUNCATED_COST * truncated
            needed, after = NEXT[state]
            if role[:1] == needed[0]:
                self._offer(best, after, cost, edits, KEEP)
            elif role[:1] == "s" and state == EMPTY:
                self._offer(best, SYSTEM, cost, edits, KEEP)
            self._offer(best, after, cost + REROLE_COST, edits, REROLE)
        self._best = best
        self._insert()
        # What may follow these two states may follow an assistant's turn too, but for a system turn, which can be deleted.
        least = self._best[ASSISTANT][0]
        for state, more in ((EMPTY, DELETE_COST), (SYSTEM, 0)):
            if state in self._best and self._best[state][0] > least + more:
                del self._best[state]
        self._turns.append((role, text))
        if len(self._turns) % _WAITING == 0:
            self._settle()

    def _settle(self) -> None:
        """Give out the edits on which all states agree."""
        lists = [edits for _, edits in self._best.values()]
        shared = shared_beginning(lists)
        self._give_out(shared.letters())
        rest = without_beginning(lists, shared.length)
        self._best = {state: (cost, edits) for (state, (cost, _)), edits in zip(self._best.items(), rest)}

    def _give_out(self, letters: list[str]) -> None:
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self._turns.popleft()
            if letter == KEEP and role[:1] == "s":
                self._state = SYSTEM
            elif letter != DELETE:
                needed, self._state = NEXT[self._state]
                role = role if letter == KEEP else needed
            self._give(letter, role, text)

    def finish(self) -> int:
        """Give out the remaining edits and return the cost of all."""
        cost, edits = min(self._best[state] for state in COMPLETE if state in self._best)
        self._give_out(edits.letters())
        return cost


class Turns:
    """Writes every turn with its edit: the repaired conversation, and what was deleted."""

    FIELDS = "place long, edit string, role string, text string"

    def __init__(self):
        self.rows = []
        self._place = 0

    def give(self, edit: str, role: str, text: str) -> None:
        self.rows.append((self._place, edit, role, text))
        self._place += 1

    def finish(self, counts: dict, cost: int) -> None:
        pass


class Summary:
    """Writes one row for each conversation: faults, cost, edits, and a digest of the repaired turns."""

    COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
    FIELDS = ", ".join(f"{c} long" for c in (*COUNTS, "cost")) + ", audit string, repaired_sha256 string"

    def __init__(self):
        self.rows = []
        self._edits = []
        self._digest = hashlib.sha256()
        self._joint = ""

    def give(self, edit: str, role: str, text: str) -> None:
        self._edits.append(edit)
        if edit != DELETE:
            self._digest.update(f"{self._joint}{role}:{text}".encode())
            self._joint = "\n"

    def finish(self, counts: dict, cost: int) -> None:
        self.rows.append((*(counts[c] for c in self.COUNTS), cost, "".join(self._edits), self._digest.hexdigest()))


class Conversation:
    """Counts the faults of one conversation and repairs it, turn by turn."""

    def __init__(self, writer: Turns | Summary):
        self.writer = writer
        self._repair = Repair(writer.give)
        self._counts = dict.fromkeys(Summary.COUNTS, 0)
        self._first_turn = self._turn = self._initial = self._last = None
        self._distinct = 0
        self._seen_before = set()

    def add(self, turn: int | None, known: bool, key: tuple, role: str, text: str, blank: bool, truncated: bool) -> None:
        """Rows of one turn come together: first, with ``known``, the keys that stood in earlier turns, then the turns, equal ones side by side."""
        if turn != self._turn:
            self._seen_before.clear()
            self._first_turn = turn if self._turn is None else self._first_turn
            self._turn = turn
            self._distinct += 1
        if known:
            self._seen_before.add(key)
            return
        duplicate = not blank and (key == self._last or key in self._seen_before)
        truncated = truncated and not blank and not duplicate
        self._counts["blank"] += blank
        self._counts["duplicate"] += duplicate
        self._counts["truncated"] += truncated
        self._counts["illegal"] += self._initial is not None and self._initial + role[:1] not in ("su", "ua", "au")
        self._initial, self._last = role[:1], key
        self._repair.add(role, text, blank or duplicate, truncated)

    def finish(self) -> None:
        if self._turn is not None:
            self._counts["gaps"] = self._turn - self._first_turn + 1 - self._distinct
        self.writer.finish(self._counts, self._repair.finish())


def _repair(writer: type) -> Callable:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in writer.FIELDS.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, current, rows = None, None, []

        def take() -> None:
            if conversation:
                rows.extend((current, *row) for row in conversation.writer.rows)
                conversation.writer.rows.clear()

        def written(schema: pa.Schema) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(schema)
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            rows.clear()
            return batch

        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *fields])
            for conv_id, turn, known, key_a, key_b, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation:
                        conversation.finish()
                        take()
                    conversation, current = Conversation(writer()), conv_id
                conversation.add(turn, known, (key_a, key_b), *row)
            take()
            yield written(schema)
        if conversation:
            conversation.finish()
            take()
            yield written(schema)

    return run


def _repaired(conversations: DataFrame, writer: type) -> DataFrame:
    """Send the turns of each conversation through one task in order.

    What was said in earlier turns is found before, from hashes alone, so that no
    task must remember whole conversations.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    turns = turns.select(
        "conv_id", "turn", F.lit(False).alias("known"), F.xxhash64("role", "text").alias("key_a"), F.xxhash64("text", "role").alias("key_b"),
        "role", "text", (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    key = ["conv_id", "key_a", "key_b"]
    said = F.rank().over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("turn")))
    known = turns.select(*key, "turn", said.alias("said")).where("said > 1").select(*key, "turn", F.lit(True).alias("known")).distinct()
    ordered = turns.unionByName(known, allowMissingColumns=True).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), F.desc("known"), "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair(writer), f"conv_id {kind}, {writer.FIELDS}")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair every conversation with the cheapest edits and return all its turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    number, those without one first, and equal numbers by role and text. A well-formed
    conversation is empty, or an optional system turn followed by pairs of a user's and an
    assistant's turn; a role counts by its first letter. To keep a turn costs nothing, to make
    it a user's or assistant's costs 2, to delete it 3, to insert an empty one 2. Blank turns, and
    those that repeat the role and text of an earlier one, must go; a turn that stays without
    ending in a full stop, exclamation or question mark costs 1. Of equally cheap edits the
    alphabetically first are taken.

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (``K``, ``R``, ``D`` or ``I``) and the turn's new ``role``
    and ``text``; deleted turns keep theirs. Null roles and texts count as one blank. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    return _repaired(conversations, Turns)


def summarize_repairs(conversations: DataFrame) -> DataFrame:
    """Count the faults of every conversation and state its cheapest repair, as ``repair_conversations`` makes it.

    Returns ``conv_id``; ``gaps`` (missing turn numbers between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first fault; ``illegal`` neighbours,
    which no well-formed conversation has; the ``cost`` of the edits, the edits in order
    as ``audit``, and ``repaired_sha256``, a digest of the repaired ``role:text`` lines.
    """
    return _repaired(conversations, Summary)
