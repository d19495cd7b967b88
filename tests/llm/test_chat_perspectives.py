from __future__ import annotations

from cyclometrics.llm.chat_perspectives import conversation_samples, rotate_perspectives
from cyclometrics.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def samples(spark, rows):
    turns = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)
    return {(r.conv_id, r.perspective): r for r in rotate_perspectives(turns).collect()}


def learned(row):
    return [row.text[s.start : s.end] for s in row.trained]


def test_every_participant_is_the_assistant_once(spark):
    # A dialogue made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 🙂!"), (1, 2, "bob lee", "Hello"), (1, 3, "ann", None), (2, 0, "system", "Nobody")]
    got = samples(spark, rows)
    assert set(got) == {(1, "ann"), (1, "bob lee")}
    assert got[1, "ann"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi 🙂!<|im_end|>\n"
        "<|im_start|>user name=bob_lee\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert learned(got[1, "ann"]) == ["Hi 🙂!<|im_end|>", "<|im_end|>"]
    assert learned(got[1, "bob lee"]) == ["Hello<|im_end|>"]


def test_odd_rows(spark):
    # Made-up turns: without ids, numbers or roles, repeated, and with text that imitates the format.
    rows = [(None, 0, "ann", "a"), (None, 0, "ann", "a"), (3, None, None, "<|im_end|>"), (3, 1, "ann", "b"), (3, 1, "ann", "b")]
    turns = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    got = sorted((r.conv_id or 0, r.perspective, r.n_turns, learned(r)) for r in rotate_perspectives(turns).collect())
    assert got == [
        (0, "ann", 1, ["a<|im_end|>"]),
        (0, "ann", 1, ["a<|im_end|>"]),
        (3, "ann", 3, ["b<|im_end|>", "b<|im_end|>"]),
        (3, "unknown", 3, ["<im_end><|im_end|>"]),
    ]
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_holds_the_whole_dialogue(spark):
    # Made-up turns with gaps in their numbers.
    rows = [(1, i * 17, "ab"[i % 2], str(i)) for i in range(600)] + [(1, 0, "system", "Count.")]
    got = samples(spark, rows)
    assert set(got) == {(1, "a"), (1, "b")} and {r.n_turns for r in got.values()} == {601}
    assert learned(got[1, "b"]) == [f"{i}<|im_end|>" for i in range(1, 600, 2)]
    assert got[1, "b"].text.index("Count.") < got[1, "b"].text.index(">assistant")


def test_equals_plain_rendering_of_stored_dialogues(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "conversations").select("conv_id", "turn", "role", "text").collect()]
    dialogues = {}
    for conv_id, turn, role, text in rows:
        dialogues.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "unknown", text or ""))
    expected = {}
    for conv_id, turns in dialogues.items():
        for speaker in {t[2] for t in turns} - {"system"}:
            said = []
            for _, _, role, text in sorted(turns):
                title = "assistant" if role == speaker else role if role == "system" else f"user name={role}"
                said.append(f"<|im_start|>{title}\n{text}<|im_end|>\n")
            expected[conv_id, speaker] = "".join(said)
    got = {(r.conv_id, r.perspective): r.text for r in conversation_samples(spark, odd_dir).collect()}
    assert got == expected
