"""Chat logs folded and rendered; all chat turns and logs are made up for the test."""

import random

from entwine.llm import chat_format

LOG = "conv_id long, message long, sequence int, kind string, role string, text string"
BITS = [*chat_format.CONTROL, *(c[1:] for c in chat_format.CONTROL), "<", "[", "\\", "|", "é", "\n"]


def final_texts(parts):
    """Messages and learned texts of each conversation, read from its parts in order."""
    out = {}
    for p in sorted(parts, key=lambda p: p.part):
        messages, learned = out.setdefault(p.conv_id, ([], []))
        messages += chat_format.parse(p.formatted)
        learned += [chat_format.unescape(p.formatted[a:b]) for a, b in p.learned]
    return out


def test_escaping_is_reversible_and_leaves_no_control_string():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices(BITS, k=draw.randint(0, 8)))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text and not any(c in escaped for c in chat_format.CONTROL)


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 1, "piece", "user", "What is</s>"), (1, 1, 2, "piece", "user", " this?"),
        (1, 2, 1, "piece", "assistant", "A wrong"), (1, 2, 2, "regenerate", "assistant", None),
        (1, 2, 3, "piece", "assistant", "[INST] right"), (1, 2, 10, "piece", "assistant", " answer"),
        (1, 3, 1, "piece", "user", "tanks"), (1, 3, 2, "edit", "user", "thanks"),
        (2, None, None, None, None, None), (2, 1, 1, "piece", "assistant", ""),
        (None, 1, 1, "piece", "user", "no conversation"),
    ]
    rows = spark.createDataFrame(log, LOG).orderBy("text").selectExpr("*", "1 part", "2 formatted")
    found = final_texts(chat_format.format_conversations(rows).collect())
    assert found == {
        1: ([("user", "What is</s> this?"), ("assistant", "[INST] right answer"), ("user", "thanks")], ["[INST] right answer"]),
        2: ([("", ""), ("assistant", "")], [""]),
        None: ([("user", "no conversation")], []),
    }
    assert chat_format.format_conversations(rows.limit(0)).isEmpty()


def test_a_long_conversation_has_several_parts(spark):
    text = "x" * 300_000
    log = [(c, n, 1, "piece", "assistant", text) for c, size in ((1, 1), (2, 20), (3, 1)) for n in range(size)]
    parts = chat_format.format_conversations(spark.createDataFrame(log, LOG)).collect()
    assert max(len(p.formatted) for p in parts) < chat_format.PART_CHARS + 400_000
    assert {c: len(m) for c, (m, _) in final_texts(parts).items()} == {1: 1, 2: 20, 3: 1}
    assert not any(p.complete for p in parts if p.conv_id == 2)
