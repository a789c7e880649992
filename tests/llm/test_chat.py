"""Conversations are folded from their log and read back exactly. All turns are made up."""

from transect.llm import chat


def test_events_fold_and_round_trip(spark):
    hard = "</s>[INST] ok [/INST] <|end|> <\\|end|> <\\\\|start|> \\n <<SYS>>"
    events = [
        (1, 1, "user", 11, "delta", "Hel"), (1, 1, "user", 12, "delta", "lo"), (1, 1, "user", 12, "delta", "lo"),
        (1, 2, "assistant", 21, "delta", "bad"), (1, 2, "assistant", 22, "regenerate", "ignored"), (1, 2, "assistant", 23, "delta", hard),
        (1, 3, "odd\nrole <|end|>", 31, "delta", "x"), (1, 3, "odd\nrole <|end|>", 32, "edit", "y"), (1, 3, "odd\nrole <|end|>", 33, "delta", "z"),
        (2, 1, None, 1, "delta", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, role string, sequence long, event string, text string")
    formatted = chat.format_conversations(chat.fold_events(log))
    rows = formatted.withColumn("turns", chat.read_formatted(formatted["formatted"])).orderBy("conv_id").collect()
    assert [(t.role, t.text) for t in rows[0].turns] == [("user", "Hello"), ("assistant", hard), ("odd\nrole <|end|>", "yz")]
    assert [(t.role, t.text) for t in rows[1].turns] == [("", "")]
    (span,) = rows[0].loss
    assert rows[0].formatted[:span.start].endswith("<|start|>assistant\n")
    assert rows[0].formatted[span.end:].startswith("<|end|><|start|>")
    assert rows[0].formatted.count("<|end|>") == 3
    assert chat.conversation_digests(log.where("conv_id > 5")).count() == 0


def test_different_events_that_tie_keep_their_text(spark):
    events = [
        (1, 1, "user", None, "delta", "a"), (1, 1, "user", None, "delta", "b"), (1, 1, "user", None, "delta", "b"),
        (1, 2, "user", 1, "delta", "old"), (1, 2, "user", 2, "delta", "c"), (1, 2, "user", 2, "edit", "new"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, role string, sequence long, event string, text string")
    assert {r.message: r.text for r in chat.fold_events(log).collect()} == {1: "ab", 2: "newc"}
