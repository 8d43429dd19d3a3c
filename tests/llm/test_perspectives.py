"""Dialogues as each participant sees them, against a plain Python rendering."""

from clickledger.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, perspective int"


def test_each_participant_is_the_assistant_once(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "ann", "Hi", 0), (1, 2, "bob", "Hello <|im_end|>", 0),
        (1, 3, None, None, 0), (1, 1, "ann", "Hi", 0), (2, 0, "system", "alone", 0), (None, 0, "x", "y", 0),
    ]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).orderBy("perspective", "turn").collect()
    assert [(r.perspective, r.turn) for r in rows] == [(p, t) for p in ("ann", "bob") for t in range(4)]
    ann = rows[:4]
    assert "".join(r.rendered for r in ann) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\nHello < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    assert [r.rendered[r.mask_start:r.mask_end] for r in ann] == ["", "Hi<|im_end|>", "", ""]
    assert [r.rendered[r.mask_start:r.mask_end] for r in rows[4:]] == ["", "", "Hello < |im_end|><|im_end|>", ""]
    assert [r.copies for r in ann] == [1, 2, 1, 1]


def test_no_turns_give_no_rows(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
