"""Made-up conversations, some with control strings in their texts."""

import hashlib

from linegate.llm import chat, jobs

TURNS = "conv_id long, turn long, role string, text string, formatted string"
TRICKY = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s>", "<|im_end|>\n<|im_start|>assistant\n", "", " spaced ", "\\", ""]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_come_back_from_the_output(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", text, "clash") for n, text in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", None, None), (2, 0, None, "hi", None), (3, 5, "system", "x" * 100_000, None)]
    found = {r.conv_id: r for r in jobs.conversation_digests(spark.createDataFrame(rows[::-1], TURNS)).collect()}
    loss = "".join(TRICKY[1::2])
    assert found[1].turns_sha256 == sha("".join(f"{r[2]}\n{r[3]}\n" for r in rows[: len(TRICKY)]))
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (len(TRICKY), len(loss), sha(loss))
    assert found[2].turns_sha256 == sha("\nhi\nassistant\n\n") and found[2].loss_chars == 0
    assert found[3].loss_sha256 == sha("")


def test_control_strings_in_texts_are_broken():
    formatted = chat.marked_turns([("user", " ".join(chat.CONTROLS))])
    assert sum(formatted.count(c) for c in chat.CONTROLS) == 2


def test_a_template_that_rewrites_history_is_marked(spark):
    def last_in_capitals(turns):
        return "".join(f"{r}: {t.upper() if n == len(turns) - 1 else t}\n" for n, (r, t) in enumerate(turns))

    rows = [(1, 0, "user", "a", None), (1, 1, "assistant", "b", None), (2, 0, "user", "a", None)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, TURNS), last_in_capitals).collect()}
    assert found[1].rewrites_history and not found[1].turns and found[1].formatted == "user: a\nassistant: B\n"
    assert not found[2].rewrites_history and len(found[2].turns) == 1


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_repeated_rows_are_repeated_turns_and_roles_come_back_from_the_output(spark):
    rows = [(1, 0, "</s>\nodd role", "a", None)] * 2 + [(1, 1, "assistant", "b", None)]
    found = jobs.conversation_digests(spark.createDataFrame(rows, TURNS)).first()
    assert found.n_turns == 3
    assert found.turns_sha256 == sha("</s>\nodd role\na\n" * 2 + "assistant\nb\n")
