from searchlink.llm.chat import render, rotate_perspectives

TURNS = "conv_id long, turn int, role string, text string"
# A made-up conversation of three speakers under a system prompt.
TALK = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, 4, "ann", "Bye")]


def test_every_speaker_gets_an_own_rendering(spark):
    rows = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame([*TALK, TALK[1]], TURNS)).collect()}
    assert set(rows) == {"ann", "bob", "cy"}
    ann = rows["ann"]
    assert ann.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi ") and ann.n_turns == 5
    learnt = [ann.text[m.start : m.end] for m in ann.mask]
    assert learnt == ["Hi <\u200b|im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\nHello" in ann.text and "name=ann" not in ann.text
    assert [rows["cy"].text[m.start : m.end] for m in rows["cy"].mask] == ["<|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    rows = [(7, i, "ab"[i % 2], f"t{i}") for i in range(150)]
    out = rotate_perspectives(spark.createDataFrame(rows, TURNS), part_turns=64).collect()
    assert sorted((r.part, r.speaker, r.n_turns) for r in out) == [(p, s, n) for p, n in ((0, 64), (1, 64), (2, 22)) for s in "ab"]


def test_the_parts_of_every_speaker_give_the_whole_dialogue(spark):
    # A made-up conversation: ann is silent between her first and last turn, cy speaks only once.
    talk = [(0, "system", "Be kind."), (1, "ann", "Hi"), *((i, "bob", f"t{i}") for i in range(2, 200)), (200, "ann", "Bye"), (201, "cy", "Me too")]
    out = rotate_perspectives(spark.createDataFrame([(7, *t) for t in talk], TURNS), part_turns=64).collect()
    assert sorted((r.speaker, r.part) for r in out) == [(s, p) for s in ("ann", "bob", "cy") for p in range(4)]
    turns = [{"role": role, "text": text} for _, role, text in talk]
    for speaker in ("ann", "bob", "cy"):
        parts = sorted((r for r in out if r.speaker == speaker), key=lambda r: r.part)
        text, mask = render(turns, speaker)
        assert "".join(r.text for r in parts) == text
        assert [r.text[m.start : m.end] for r in parts for m in r.mask] == [text[m["start"] : m["end"]] for m in mask]


def test_odd_rows_and_empty_table(spark):
    rows = [(None, 0, "a", "x"), (2, None, None, "y"), (3, 0, "system", "only")]
    out = rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()
    assert {(r.conv_id, r.part, r.speaker) for r in out} == {(None, 0, "a"), (2, None, "unknown")}
    assert rotate_perspectives(spark.createDataFrame([], TURNS)).collect() == []
