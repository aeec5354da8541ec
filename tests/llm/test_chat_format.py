"""Conversations as training windows; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from carefabric.llm import chat_format, jobs

SCHEMA = "conv_id long, turn long, role string, text string, window string, conv string"
ODD_TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\n", "<\\\\|im_end|>", "<<SYS>>x<</SYS>>", "<<|im_end|", "[\\/INST]", "\\", "$1 \\1",
             "", None, "line\nline\n", "é" * 300, "𝄞 clef", "<s", "<" * 5 + "s>"]


def conversations():
    rng = random.Random(4)
    rows = []
    for conv in range(12):
        if conv % 3:
            rows.append((conv, 0, "system", f"Be brief {conv}."))
        rows += [(conv, k, "assistant" if k % 2 == 0 else "user", rng.choice(ODD_TEXTS)) for k in range(1, rng.randrange(2, 40))]
    rows += [(50, k, "assistant" if k % 2 else "user", f"turn {k} " * rng.randrange(9)) for k in range(700)]
    rows += [(50, 3, "assistant", "said twice")] * 2 + [(None, 0, "user", "who"), (None, 1, "assistant", "me"), (60, None, None, None), (60, 0, "assistant", "x")]
    rows += [(61, 1, "a\\sb\nc<|im_end|>", "odd role"), (61, 2, "user", "y" * 9000), (62, 5, "system", "late"), (62, 1, "user", "z" * 900), (62, 9, "assistant", "w" * 900)]
    return rows


def ordered(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: sorted(t) for conv, t in turns.items()}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_windows_hold_every_turn_once_within_the_budget(spark):
    rows = conversations()
    windows = (chat_format.format_conversations(frame(spark, rows), budget=200, history=60)
               .select("*", chat_format.read_turns(F.col("text")).alias("read"), chat_format.trained_texts(F.col("text"), F.col("loss")).alias("trained"))
               .orderBy("conv_id", "window").collect())
    read, trained = defaultdict(list), defaultdict(list)
    repeats = 0
    for w in windows:
        turns = [(t["role"], t["text"]) for t in w["read"]]
        context, new = turns[:w["n_repeated"]], turns[w["n_repeated"]:]
        assert new and (w["n_tokens"] <= 200 or len([t for t in new if t[0] != "system"]) == 1)
        history = [t for t in context if t[0] != "system"]
        assert history == read[w["conv_id"]][len(read[w["conv_id"]]) - len(history):]
        system = [t for t in read[w["conv_id"]] if t[0] == "system"]
        assert [t for t in context if t[0] == "system"] == system
        assert w["text"].count("<|im_start|>") == w["text"].count("<|im_end|>") == len(turns)
        masked = [w["text"][s["start"]:s["end"]] for s in w["loss"]]
        assert [t for t in masked if not set(t) & set("<[")] == [t for t in w["trained"] if not set(t) & set("<[")]
        read[w["conv_id"]] += new
        trained[w["conv_id"]] += w["trained"]
        repeats += len(history)
    expected = ordered(rows)
    assert read == {conv: [t[1:] for t in turns] for conv, turns in expected.items()}
    assert dict(trained) == {conv: [t[2] for t in turns if t[1] == "assistant"] for conv, turns in expected.items()}
    assert repeats > 50


def test_digests_of_conversations(spark):
    rows = conversations()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["conv_id"]: r for r in jobs.conversation_digests(frame(spark, rows)).collect()}
    expected = ordered(rows)
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
        assert row["formatted_chars"] > sum(len(text) for _, _, text in turns)


def test_no_conversations(spark):
    assert chat_format.format_conversations(frame(spark, [])).count() == 0
    assert jobs.conversation_digests(frame(spark, [])).count() == 0
