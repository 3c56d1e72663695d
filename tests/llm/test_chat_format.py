"""Chat repair against a search of all repairs. The conversations are made up for the tests."""

import random
from itertools import product

from ordermart.llm.chat_format import (
    ALIASES, ASSISTANT, AT_END, BETWEEN, INSERT, MERGE, RELABEL, RELABEL_UNKNOWN, START, format_chats, repair, role_number,
)

SCHEMA = "conv_id long, turn long, role string, text string, rendered string"


def cost(given, plan):
    """Cost of a repair (new role and whether merged, per turn), or None if it isn't legal."""
    last, total = START, 0
    for g, (new, merged) in zip(given, plan, strict=True):
        total += 0 if g == new else RELABEL if g else RELABEL_UNKNOWN
        if merged:
            if last != new:
                return None
            total += MERGE
        elif (last, new) in BETWEEN:
            total += INSERT * len(BETWEEN[last, new])
        else:
            return None
        last = new
    return total + INSERT * len(AT_END[last])


def test_repairs_are_the_cheapest():
    for n in range(1, 5):
        for given in product(range(4), repeat=n):
            best = min(c for plan in product(product((1, 2, 3), (False, True)), repeat=n) if (c := cost(given, plan)) is not None)
            assert cost(given, [(new, merged) for new, merged, _ in repair(list(given))]) == best


def parse(text):
    """Roles and texts of a rendered conversation."""
    turns = []
    for part in text.split("<|end|>\n")[:-1]:
        role, _, body = part.removeprefix("<|").partition("|>\n")
        turns.append((role, body))
    assert text.endswith("<|end|>\n") or not text
    return turns


def whole(rows):
    chats = {}
    for r in sorted(rows, key=lambda r: r.turn_no):
        chats.setdefault(r.conv_id, []).append(r)
    return chats


def test_rendered_conversations_are_legal_and_complete(spark):
    rng = random.Random(6)
    roles = ["user", "assistant", "system", None, "Human", "narrator", ""]
    rows = [(c, t, rng.choice(roles[:2] * 4 + roles), rng.choice([f"c{c}t{t} <|user|>\nx", "", None]), "clash") for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(100, t, rng.choice(roles[:2] * 9 + roles), f"long{t}", None) for t in range(3000)]  # in several partitions
    rows += [(None, 1, "user", "no id", None), (None, None, "assistant", "no turn", None), (7, 1, "user", "again", None), (7, 1, "user", "again", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = format_chats(turns.repartition(5)).collect()
    assert len(found) == len(rows)
    for conv_id, turns_out in whole(found).items():
        mine = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1] or 0))
        chat = parse("".join(r.rendered for r in turns_out))
        names = [role for role, _ in chat]
        body = names[1:] if names[0] == "system" else names
        assert body == ["user", "assistant"] * (len(body) // 2) and body
        assert sorted("".join(t for _, t in chat).replace("\n", "")) == sorted("".join((r[3] or "").replace("<|", "< |") for r in mine).replace("\n", ""))
        plan = [({"system": 1, "user": 2, "assistant": 3}[r.role], "merge" in r.action) for r in turns_out]
        if len({r[1] for r in mine}) == len(mine):
            given = [role_number(r[2]) for r in mine]
            assert cost(given, plan) == cost(given, [(new, merged) for new, merged, _ in repair(given)])


def test_legal_conversations_stay_as_they_are(spark):
    rows = [(1, 0, "system", "s", None), (1, 1, "user", "u", None), (1, 2, "assistant", "a", None)]
    found = format_chats(spark.createDataFrame(rows, SCHEMA)).orderBy("turn_no").collect()
    assert [r.action for r in found] == ["keep"] * 3
    assert "".join(r.rendered for r in found) == "<|system|>\ns<|end|>\n<|user|>\nu<|end|>\n<|assistant|>\na<|end|>\n"
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert ALIASES["human"] == "user" and ASSISTANT == 3
