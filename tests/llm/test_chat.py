from pyspark.sql import functions as F

from gustline.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up turns, some of which imitate control strings.
TRICKS = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|text|>x<|", "<<s>", "[[INST]\\", "\\", "<", "a\nb", "", None, "$1 \\$2"]


def conversations():
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(TRICKS)]
    rows += [(2, 0, "system", "be brief"), *[(2, i, "assistant" if i % 2 == 0 else "user", f"w{i} " * (7 * i % 90)) for i in range(1, 60)]]
    rows += [(3, 0, "assistant", "long " * 3000), (3, 1, "user", "short"), (3, 2, "assistant", "end"), (3, 2, "assistant", "end"), (3, None, None, "last")]
    return rows + [(None, 0, "<|turn|>\n", "no id"), (None, 1, "assistant", "yes")]


def test_windows_give_back_every_turn_once_and_in_order(spark):
    turns = spark.createDataFrame(conversations(), SCHEMA)
    windows = chat.chat_windows(turns, budget=400, system=50, history=60)
    read = windows.withColumn("turns", chat.read_turns(F.col("formatted"), F.col("context_turns"))).withColumn(
        "learned", chat.read_loss(F.col("formatted"), F.col("loss"))).orderBy("conv", "window").collect()
    for conv in (1, 2, 3, None):
        want = [(r or "", t or "") for c, n, r, t in conversations() if c == conv]
        own = [w for w in read if w.conv == conv]
        assert [(t.role, t.text) for w in own for t in w.turns] == want
        assert [t for w in own for t in w.learned] == [t for r, t in want if r == "assistant"]
    second = [w for w in read if w.conv == 2]
    assert len(second) > 3
    for w in second[1:]:
        assert w.formatted.startswith("<|turn|>system<|text|>be brief<|end|>") and w.context_turns >= 1
        assert len(w.formatted.split()) <= 400
    assert any(w.context_turns > 1 for w in second)


def test_every_window_begins_with_what_directly_precedes_it(spark):
    # Made-up turns with prompts of many lengths, up to several windows long.
    lengths = {1: [600, 100], 2: [1100, 100], 3: [300, 20, 520, 30, 700, 10, 3000, 40, 5, 5], 4: [250, 250, 250, 258], 5: [250, 250, 250, 259]}
    rows = [(c, i, "assistant" if i % 2 else "user", f"{c}.{i} " * n) for c, ns in lengths.items() for i, n in enumerate(ns)]
    rows += [(6, 0, "system", "be brief"), (6, 1, "user", "ask " * 1500), (6, 2, "assistant", "answer")]
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", chat.read_turns(F.col("formatted"), F.lit(0)))
    found = windows.orderBy("conv", "window").collect()
    for conv in range(1, 7):
        want, at = [(r, t) for c, _, r, t in rows if c == conv], 0
        for w in (w for w in found if w.conv == conv):
            turns = [tuple(t) for t in w.turns]
            context = turns[:w.context_turns]
            if conv == 6 and context:
                assert context.pop(0) == want[0]
            assert context == want[at - len(context):at] and (context or at <= (conv == 6))
            at += len(turns) - w.context_turns
        assert at == len(want)
    assert [sum(w.conv == conv for w in found) for conv in (1, 4)] == [1, 1] and sum(w.conv == 5 for w in found) > 1


def test_an_empty_table_has_no_windows(spark):
    assert chat.chat_windows(spark.createDataFrame([], SCHEMA)).count() == 0
