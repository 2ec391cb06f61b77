"""Formatted conversations read back as they were. All chat turns here are made up."""

import hashlib
import random

import pytest

from workforce_analytics.llm import chat

PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]", "[\\INST]",
          "<\\</SYS>>", "<\\\\s>", "\\", "[", "<", "/", "INST]", "s>", " ", "\n", "é", "𝄞", "ok"]


def contents(rng, n):
    return ["".join(rng.choices(PIECES, k=rng.randrange(7))) for _ in range(n)]


def test_any_turns_read_back():
    rng = random.Random(6)
    for _ in range(2000):
        source = list(zip(rng.choices(["user", "assistant", "system", "tool", "", "[TEXT] </s>"], k=5), contents(rng, 5)))
        assert chat.turns("".join(chat.write_turn(*turn)[0] for turn in source)) == source
        for text in contents(rng, 3):
            assert chat.unescape(chat.escape(text)) == text
            assert not chat._MARK.search(chat.escape(text))


def test_only_conflicts_are_escaped():
    assert chat.write_turn("user", "a \\ b [x]")[0] == "[INST] a \\ b [x] [/INST]"
    assert chat.write_turn("assistant", "</s>[INST] ok")[0] == " <\\/s>[\\INST] ok </s>"
    assert chat.write_turn("user", "[\\INST]")[0] == "[INST] [\\\\INST] [/INST]"


@pytest.mark.parametrize("text", ["[INST] a", "x", " a </s> b", "[INST] a </s>", "[ROLE] a [/ROLE]", "[INST] [/INST]"])
def test_other_texts_are_refused(text):
    with pytest.raises(ValueError):
        chat.turns(text)


SCHEMA = "conv_id long, turn long, role string, text string, key int, block string, part string, loss string"


def test_conversations(spark):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant"]), x) for c in range(40) for t, x in enumerate(contents(rng, c % 7))]
    rows += [(50, None, "user", "no turn"), (50, 3, None, None), (51, 1, "user", "twice"), (51, 1, "user", "twice")]
    rows += [(None, 0, "user", "no id"), (2**60 + 1, 0, "assistant", "long " * 50_000)]
    rows += [(60, t, "assistant", f"turn {t}") for t in range(9000)]  # more than one block of turns
    shuffled = rng.sample(rows, len(rows))
    df = spark.createDataFrame([(*r, 1, "b", None, None) for r in shuffled], SCHEMA).repartition(7)
    formatted = chat.format_conversations(df)
    assert formatted.filter("conv_id = 60").count() == 3 and formatted.filter("conv_id = 5").count() == 1
    found = {r.conv_id: r for r in chat.conversation_figures(formatted).collect()}
    assert len(found) == len({r[0] for r in rows})
    for key, figures in found.items():
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", (r[3] or "").encode()))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text for _, _, role, text in own if role == "assistant")
        assert figures.n_turns == len(own) and figures.loss_chars == len(learnt)
        assert figures.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert figures.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert figures.formatted_chars >= len(learnt)


def test_no_conversations(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert chat.conversation_figures(chat.format_conversations(df)).count() == 0
