"""Repair conversations so that an optional system turn is followed by pairs of user and assistant turns.

Every turn is kept (K), given the role that fits (R) or deleted (D), and empty
turns are inserted (I) where one is missing.  Blank and repeated turns must go;
keeping a truncated one costs a little.  The letters of a conversation's edits,
in order, are its audit.  Of all cheapest repairs the one with the least audit
in ASCII order is taken:

* Going back from the last turn, a table of costs holds the cheapest repair of
  the rest for each role that may come before it.
* The edits on cheapest repairs form a graph.  They are ranked by the first 1,
  2, 4, ... letters of the least audit from each edit on: the rank of the first
  half is followed by that of the edit which a pointer, doubled in each step,
  reaches after it.  The least-ranked first edit leads through the pointers to
  all others.

Turns are read in order and their texts wait in a file of bounded memory, so a
conversation of any length takes some hundred bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b, sha256
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What came last: nothing yet, then the initials of the roles.  A repair ends at nothing or an assistant turn.
STATES = ("", "s", "u", "a")
#: The states that a kept turn may lead to, and the one that a new role leads to.
FOLLOWS, NEW = ((1, 2), (2,), (3,), (2,)), (2, 2, 3, 2)
ROLES = {2: b"user", 3: b"assistant"}
#: Turns whose conversations are repaired together, and bytes of texts kept in memory meanwhile.
TOGETHER, IN_MEMORY = 20_000, 64 << 20


@dataclass(frozen=True)
class Layer:
    """The edits before one turn, or after the last: costs of the rest by state, less `base`, and the edits on cheapest repairs.

    An edit has a letter, the state it starts from, and the state it leads to, plus
    4 if that lies behind the turn.
    """

    costs: tuple
    base: int
    letters: np.ndarray
    tails: np.ndarray
    heads: np.ndarray


@lru_cache(maxsize=4096)
def _layer(initial: str, fault: str, rest: tuple) -> Layer:
    """The layer of a turn, given the costs behind it; without `rest`, the one after the last turn."""
    edits = [(state, "I", NEW[state], INSERT) for state in range(4)]
    if rest:
        late = TRUNCATED if fault == "truncated" else 0
        edits += [(state, "D", state + 4, DELETE) for state in range(4)]
        if fault in ("", "truncated"):
            edits += [(state, "R", NEW[state] + 4, REROLE + late) for state in range(4)]
            edits += [(state, "K", new + 4, late) for state in range(4) for new in FOLLOWS[state] if STATES[new] == initial]
    costs = ([np.inf] * 4 if rest else [0, np.inf, np.inf, 0]) + list(rest)
    for _ in range(3):  # inserted turns lead on within the layer, two at most
        for state, _letter, head, cost in edits:
            costs[state] = min(costs[state], cost + costs[head])
    best = sorted((state, letter, head) for state, letter, head, cost in edits if costs[state] == cost + costs[head])
    if not rest:
        best = sorted([*best, (0, "\0", 0), (3, "\0", 3)])
    tails, letters, heads = zip(*best, strict=True)
    base = min(costs[:4])
    return Layer(tuple(cost - base for cost in costs[:4]), base, np.array([ord(x) for x in letters]), np.array(tails), np.array(heads))


def least_audits(conversations: list[list[tuple[str, str]]]) -> list[tuple[int, bytes, list[int]]]:
    """For conversations given as (role initial, fault) of each turn: cost, audit, and the state after each edit."""
    layers, starts, costs = [], [], []
    for turns in conversations:
        own = [_layer("", "", ())]
        for initial, fault in reversed(turns):
            own.append(_layer(initial, fault, own[-1].costs))
        starts.append(4 * len(layers))
        costs.append(int(sum(layer.base for layer in own) + own[-1].costs[0]))
        layers += reversed(own)
    place = np.repeat(4 * np.arange(len(layers)), [len(layer.letters) for layer in layers])
    letters, tails, heads = (np.concatenate([getattr(layer, name) for layer in layers]) for name in ("letters", "tails", "heads"))
    first_edit = np.searchsorted(tails + place, np.arange(4 * len(layers) + 1))
    options = [np.arange(first_edit[start], first_edit[start + 1]) for start in starts]
    every = np.concatenate(options)

    # The edits of one state have different letters, so the first is followed by the least audit.
    pointers, ranks, lengths = [first_edit[heads + place]], letters, (letters > 0).astype(np.int64)
    while letters[pointers[-1][every]].any():
        ranks = np.unique(ranks * (ranks.max() + 1) + ranks[pointers[-1]], return_inverse=True)[1]
        lengths = lengths + lengths[pointers[-1]]
        pointers.append(pointers[-1][pointers[-1]])
    chosen = np.array([edits[ranks[edits].argmin()] for edits in options])
    lengths = (lengths + lengths[pointers[-1]])[chosen]
    ends = np.cumsum(lengths)
    step, path = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths), np.repeat(chosen, lengths)
    for power, pointer in enumerate(pointers):
        ahead = (step >> power & 1).astype(bool)
        path[ahead] = pointer[path[ahead]]
    audit, states = letters[path].astype(np.uint8).tobytes(), (heads[path] % 4).tolist()
    return [(cost, audit[end - size : end], states[end - size : end]) for cost, size, end in zip(costs, lengths.tolist(), ends.tolist(), strict=True)]


@dataclass
class Conversation:
    """What is known of a conversation once its turns are read, and then of its repair."""

    conv_id: object
    turns: list = field(default_factory=list)
    sizes: list = field(default_factory=list)
    seen: set = field(default_factory=set)
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    illegal: int = 0
    cost: int = 0
    audit: bytes = b""
    states: list = field(default_factory=list)

    def read(self, turn: int | None, role: bytes, text: bytes, texts) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        initial, end = role.decode()[:1], text.rstrip(SPACE)[-1:]
        self.illegal += bool(self.turns) and self.turns[-1][0] + initial not in ("su", "ua", "au")
        key = blake2b(b"%d:%b%b" % (len(role), role, text), digest_size=16).digest()
        fault = "blank" if not end else "duplicate" if key in self.seen else "" if end in b".!?" else "truncated"
        self.seen.add(key)
        self.turns.append((initial, fault))
        if fault in ("", "truncated"):
            texts.write(role + text)
            self.sizes.append((len(role), len(text)))

    def faults(self, name: str) -> int:
        return sum(fault == name for _, fault in self.turns)

    def repaired(self, texts) -> Iterator[tuple[str, bytes, bytes]]:
        """Letter, role and text of each turn of the repair; reads what `read` wrote."""
        turns, sizes = iter(self.turns), iter(self.sizes)
        for letter, state in zip(self.audit.decode(), self.states, strict=True):
            role, text = ROLES.get(state), b""
            if letter != "I" and next(turns)[1] in ("", "truncated"):
                old, size = next(sizes)
                own, text = texts.read(old), texts.read(size)
                role = own if letter == "K" else role
            if letter != "D":
                yield letter, role, text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator]]:
    """Each conversation with its repaired turns, which must be read before the next; rows come in order."""
    held, n_turns, texts = [], 0, SpooledTemporaryFile(IN_MEMORY)

    def mended() -> Iterator[tuple[Conversation, Iterator]]:
        texts.seek(0)
        for conversation, (cost, audit, states) in zip(held, least_audits([x.turns for x in held]), strict=True):
            conversation.cost, conversation.audit, conversation.states = cost, audit, states
            yield conversation, conversation.repaired(texts)

    for batch in batches:
        columns = [batch.column(i).cast(pa.binary()).to_pylist() if i > 1 else batch.column(i).to_pylist() for i in range(4)]
        for conv_id, turn, role, text in zip(*columns, strict=True):
            if not held or held[-1].conv_id != conv_id:
                if n_turns >= TOGETHER:
                    yield from mended()
                    texts.close()
                    held, n_turns, texts = [], 0, SpooledTemporaryFile(IN_MEMORY)
                held.append(Conversation(conv_id))
            held[-1].read(turn, role, text, texts)
            n_turns += 1
    if held:
        yield from mended()
    texts.close()


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, in order; a null role or text counts as one space."""
    spaced = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *spaced).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) if any(x is not None for x in column) else pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names=names)

    for found, turns in _repair(batches):
        digest = sha256()
        for i, (_, role, text) in enumerate(turns):
            digest.update(b"%b%b:" % (b"\n" if i else b"", role))
            digest.update(text)
        gaps = 0 if found.first is None else found.last - found.first + 1 - found.distinct
        faults = [found.faults(name) for name in ("blank", "duplicate", "truncated")]
        rows.append((found.conv_id, gaps, *faults, found.illegal, found.cost, found.audit.decode(), digest.hexdigest()))
        if len(rows) >= 10_000:
            yield batch()
            rows = []
    if rows:
        yield batch()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    rows, size = [], 0
    for found, turns in _repair(batches):
        for i, (letter, role, text) in enumerate(turns):
            rows.append((found.conv_id, i, role.decode(), text.decode(), letter))
            size += len(text)
            if len(rows) >= 10_000 or size > IN_MEMORY:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=["conv_id", "turn", "role", "text", "edit"])
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=["conv_id", "turn", "role", "text", "edit"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I).

    Takes conv_id (a bigint), turn, role and text; other columns are ignored.  Turns
    are ordered by number, nulls first, then by role and text.  Null roles and texts
    count as one space, so such texts are blank.  Rows without a conv_id are one
    conversation.  One that loses all its turns gives no rows.
    """
    return _in_order(rows).mapInArrow(_turns, "conv_id bigint, turn bigint, role string, text string, edit string")


def conversation_faults(rows: DataFrame) -> DataFrame:
    """One row for each conversation of `rows`, with the rules of repair_conversations.

    gaps: turn numbers missing between the first and the last.  blank, duplicate and
    truncated: turns by their first fault; a duplicate repeats role and text of an
    earlier turn, a truncated one does not end in a full stop, question or
    exclamation mark.  illegal: neighbours whose roles may not follow each other.
    cost and audit: the cheapest repair.  repaired_sha256: digest of its lines
    `role:text`.
    """
    return _in_order(rows).mapInArrow(_reports, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
