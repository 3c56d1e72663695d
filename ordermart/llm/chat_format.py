"""Chat formatting with minimum-cost repair of the roles.

A conversation is legal if it may start with one system turn, then has user and assistant turns in
alternation, the user first, and ends with the assistant. Illegal ones are repaired at the least cost:
a turn can be merged into the one before it, given another role, or preceded by empty turns. Dynamic
programming over the last role finds the cheapest repair, since that role is all that the next
turn depends on.

For the same reason a conversation can be cut anywhere: the costs from each role before a piece to
each role after it sum the piece up. So the turns are sorted into partitions of even size, however
long one conversation is, and only the pieces at partition borders are matched by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_root

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
# Roles under other names.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

MERGE, RELABEL, RELABEL_UNKNOWN, INSERT = 2, 3, 1, 4
NEVER = 10**9

# Empty turns needed between the last role and a new turn's role; missing pairs are impossible.
BETWEEN: dict[tuple[int, int], tuple[int, ...]] = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (USER, USER): (ASSISTANT,),
    (ASSISTANT, USER): (), (ASSISTANT, ASSISTANT): (USER,),
}
# Empty turns needed at the end, and none for a conversation without turns.
AT_END = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}

OUTPUT = "conv_id long, turn_no long, turn long, role string, action string, rendered string"


def role_number(role: str | None) -> int:
    """The role's number, 0 if it is unknown."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else 0


def steps(given: int) -> list[tuple[int, int, int, bool]]:
    """Ways to place a turn of a role: last role, new role, cost, whether it is merged."""
    found = []
    for new in (SYSTEM, USER, ASSISTANT):
        label = 0 if new == given else RELABEL if given else RELABEL_UNKNOWN
        found.append((new, new, label + MERGE, True))
        found += [(last, new, label + INSERT * len(empty), False) for (last, to), empty in BETWEEN.items() if to == new]
    return found


STEPS = [steps(given) for given in range(4)]


def piece_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a piece of a conversation from each last role before it to each after it."""
    costs = np.full((4, 4), NEVER, np.int64)
    np.fill_diagonal(costs, 0)
    for given in roles:
        after = np.full((4, 4), NEVER, np.int64)
        for last, new, cost, _ in STEPS[given]:
            after[:, new] = np.minimum(after[:, new], costs[:, last] + cost)
        costs = np.minimum(after, NEVER)
    return costs


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[tuple[int, bool, int]]:
    """The cheapest repair of a piece: new role, whether merged, and last role, for each turn.

    ``end`` is the role to arrive at; without it the conversation ends here and pays for its last turns.
    """
    costs = {start: 0}
    back: list[dict[int, tuple[int, bool]]] = []
    for given in roles:
        after: dict[int, int] = {}
        how: dict[int, tuple[int, bool]] = {}
        for last, new, cost, merged in STEPS[given]:
            if last in costs and costs[last] + cost < after.get(new, NEVER):
                after[new] = costs[last] + cost
                how[new] = (last, merged)
        costs = after
        back.append(how)
    if end is None:
        end = min(costs, key=lambda s: (costs[s] + INSERT * len(AT_END[s]), -s))
    found = []
    for how in reversed(back):
        last, merged = how[end]
        found.append((end, merged, last))
        end = last
    return found[::-1]


def opened(role: int) -> str:
    return f"<|{ROLES[role - 1]}|>\n"


def rendered(text: str | None, new: int, merged: bool, last: int, is_end: bool) -> str:
    """A turn's part of the rendered conversation; the parts in order make up the whole."""
    text = (text or "").replace("<|", "< |")  # a text can't open a turn
    if merged:
        out = f"\n{text}"
    else:
        empty = "".join(f"{opened(r)}<|end|>\n" for r in BETWEEN[last, new])
        out = f"{'' if last == START else '<|end|>' + chr(10)}{empty}{opened(new)}{text}"
    if is_end:
        out += "<|end|>\n" + "".join(f"{opened(r)}<|end|>\n" for r in AT_END[new])
    return out


def border_roles(pieces: list[dict]) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """Roles before and after each piece at a partition border, by (part, conv_id).

    ``pieces``: ``part``, ``conv_id`` and ``costs``, in order. The end is None for a conversation's last piece.
    """
    found = {}
    for _, group in groupby(pieces, key=lambda p: p["conv_id"]):
        run = list(group)
        costs, back = np.array([0, NEVER, NEVER, NEVER]), []
        for piece in run:
            through = costs[:, None] + np.array(piece["costs"]).reshape(4, 4)
            back.append(through.argmin(0))
            costs = through.min(0)
        role = min(range(1, 4), key=lambda s: (costs[s] + INSERT * len(AT_END[s]), -s))
        end = None
        for piece, before in zip(reversed(run), reversed(back), strict=True):
            role = int(before[role])
            found[piece["part"], piece["conv_id"]] = (role, end)
            end = role
    return found


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per turn with its repaired role and its part of the rendered conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are ignored. Turns are ordered by
    ``turn`` (null last), then role and text, and numbered in ``turn_no``, which increases within a
    conversation. Repeated rows are turns of their own. Unknown and null roles are relabelled, null
    texts are empty, and turns without ``conv_id`` form one conversation. Joining ``rendered`` by
    ``turn_no`` gives the conversation's text.
    """
    work_root(turns.sparkSession)  # checkpoints need the session's shared folder
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.xxhash64("text").asc(), F.col("_any").asc()]
    spread = turns.select("conv_id", "turn", "role", "text").withColumn("_any", F.monotonically_increasing_id())
    placed = (
        spread.repartitionByRange(*order).sortWithinPartitions(*order).drop("_any")
        .withColumns({"part": F.spark_partition_id().cast("long"), "turn_no": F.monotonically_increasing_id()})
        .checkpoint()
    )

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
        return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["conv_id"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[dict] = []
        for conv_id, rows in conversations(batches):
            part, roles = None, []
            for r in rows:
                part = r["part"]
                roles.append(role_number(r["role"]))
            pieces = [*pieces[:1], {"part": part, "conv_id": conv_id, "costs": roles}]  # the first and the latest
        for piece in pieces:
            piece["costs"] = piece_costs(piece["costs"]).ravel().tolist()
        yield pa.RecordBatch.from_pylist(pieces, pa.schema([("part", pa.int64()), ("conv_id", pa.int64()), ("costs", pa.list_(pa.int64()))]))

    # Two rows per partition at most.
    pieces = placed.select("part", "conv_id", "role").mapInArrow(ends, "part long, conv_id long, costs array<long>").collect()
    # Within a partition, the earlier conversation is the one that the partition before may share.
    order_of = lambda r: (r.part, r.conv_id is not None, r.conv_id or 0)
    borders = border_roles([r.asDict() for r in sorted(pieces, key=order_of)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])
        out: list[dict] = []
        for conv_id, rows in conversations(batches):
            piece = list(rows)
            start, end = borders.get((piece[0]["part"], conv_id), (START, None))
            out += repaired(conv_id, piece, start, end)
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return placed.mapInArrow(write, OUTPUT)


def repaired(conv_id: int | None, rows: list[dict], start: int, end: int | None) -> list[dict]:
    """The output rows of one piece."""
    given = [role_number(r["role"]) for r in rows]
    out = []
    for k, (row, (new, merged, last)) in enumerate(zip(rows, repair(given, start, end), strict=True)):
        action = "merge" if merged else "insert" if BETWEEN[last, new] else "keep"
        if new != given[k]:
            action = "relabel" if action == "keep" else f"relabel+{action}"
        is_end = end is None and k == len(rows) - 1
        out.append({
            "conv_id": conv_id, "turn_no": row["turn_no"], "turn": row["turn"], "role": ROLES[new - 1], "action": action,
            "rendered": rendered(row["text"], new, merged, last, is_end),
        })
    return out


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return format_chats(read_table(spark, tables, "conversations"))
