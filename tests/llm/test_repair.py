import hashlib
import random
import re
from itertools import product

import pytest

from searchlink.llm.repair import Repair, Turn, repair_summaries, repair_turns, repaired_turns

TURNS = "conv_id long, turn int, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def sound_repairs(turns):
    """Every repair of a short dialogue with up to two insertions in a gap, as (cost, audit, turns)."""
    inserts = [("I" * n, 3 * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    steps = [inserts]
    for turn in turns:
        late = 3 if turn.fault == "truncated" else 0
        choices = [("D", 4, [])]
        if turn.fault not in ("blank", "duplicate"):
            choices.append(("K", late, [(turn.role, turn.text)]))
            choices += [("R", 3 + late, [(role, turn.text)]) for role in ("user", "assistant")]
        steps += [choices, inserts]
    for way in product(*steps):
        left = [turn for _, _, some in way for turn in some]
        if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in left)):
            yield sum(cost for _, cost, _ in way), "".join(edits for edits, _, _ in way), left


def outcome(turns, **settings):
    *edits, cost = repair_turns(iter(turns), **settings)
    return cost, "".join(e for e, _ in edits), [(t.role, t.text) for e, t in edits if e != "D"]


def made_up_dialogue(rng, n):
    # Made-up turns: the letters stand for whole, cut off and blank texts.
    said = [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", " "]), rng.choice(["a.", "b!", "c?", "cut", " "])) for _ in range(n)]
    return [Turn(i, *t, t in said[:i]) for i, t in enumerate(said)]


def test_repairs_equal_exhaustive_search():
    rng = random.Random(2)
    for _ in range(40):
        turns = made_up_dialogue(rng, rng.randrange(4))
        assert outcome(turns) == min(sound_repairs(turns)), turns


def test_long_dialogues_don_t_depend_on_what_is_held_back():
    rng = random.Random(4)
    for n in (1, 7, 60, 400):
        turns = made_up_dialogue(rng, n)
        turns = [t._replace(repeated=False) for t in turns]
        assert outcome(turns, pending=1) == outcome(turns, pending=7) == outcome(turns, pending=10_000)


def test_colliding_hashes_change_nothing():
    turns = made_up_dialogue(random.Random(6), 40)
    narrow, wide = Repair(modulus=5), Repair()
    for turn in turns:
        narrow.add(turn)
        wide.add(turn)
    assert narrow.finish() == wide.finish()


def test_memory_is_freed_on_long_dialogues():
    search = Repair()
    most = 0
    for i in range(20_000):
        search.add(Turn(i, "user" if i % 2 else "assistant", "Yes.", False))
        if i % 1000 == 999:
            search.settle()
            most = max(most, len(search.known))
    assert most < 100


@pytest.fixture(scope="module")
def odd_turns(spark):
    # Made-up dialogues: unnumbered and repeated turns, null and strange roles, null and long texts, a gap.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 5, "user", "And"), (1, 6, "user", "x " * 50_000 + "."),
        (2, None, "system", "Be kind."), (2, None, None, "Who?"), (2, 3, "assistant", None), (2, 3, "", "So."),
        (None, 1, "user", "Lost?"), (3, 1, "user", "\x0b\n"), (4, 2, "user", "One."), (4, 2, "assistant", "Two."),
    ]
    return rows, spark.createDataFrame(rows, TURNS)


def test_summaries_of_odd_dialogues(spark, odd_turns):
    rows, turns = odd_turns
    got = {r.conv_id: r for r in repair_summaries(turns.selectExpr("*", "1 as cost", "2 as id").repartition(3)).collect()}
    assert got.keys() == {1, 2, 3, 4, None}
    for conv_id, r in got.items():
        mine = sorted(((-1 if t is None else t), role or " " if role is None else role, text if text is not None else " ") for c, t, role, text in rows if c == conv_id)
        turns = [Turn(t, role, text, (role, text) in [m[1:] for m in mine[:i]]) for i, (t, role, text) in enumerate(mine)]
        cost, audit, left = outcome(turns)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        numbers = {t for t, *_ in mine if t >= 0}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    assert (got[1].duplicate, got[1].truncated, got[1].gaps, got[3].audit) == (1, 1, 3, "D")
    assert repair_summaries(spark.createDataFrame([], TURNS)).collect() == []


def test_edits_carry_the_repaired_dialogue(odd_turns):
    _, turns = odd_turns
    audits = {r.conv_id: r.audit for r in repair_summaries(turns).collect()}
    edits = sorted((r for r in repaired_turns(turns).collect() if r.conv_id), key=lambda r: (r.conv_id, r.step))
    for conv_id in (1, 2, 3, 4):
        mine = [r for r in edits if r.conv_id == conv_id]
        assert "".join(r.edit for r in mine) == audits[conv_id] and [r.step for r in mine] == list(range(1, len(mine) + 1))
        assert SOUND.fullmatch("".join(r.role[0] for r in mine if r.edit != "D"))
