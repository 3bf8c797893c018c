"""Preference pairs against plain formatting; all chat turns are made up for the tests."""

from __future__ import annotations

import random

from casetrail.llm import preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def plain(text):
    return text.replace("<|", "<\\|")


def expected(chosen, rejected):
    same = 0
    while same < min(len(chosen), len(rejected)) - 1 and chosen[same] == rejected[same]:
        same += 1

    def show(turns):
        return "".join(f"<|{r}|>\n{plain(t)}<|end|>\n" for r, t in turns)

    def mask(turns):
        out = []
        for r, t in turns:
            head, rest = len(f"<|{r}|>\n"), len(plain(t)) + len("<|end|>\n")
            out.append((head, rest) if r == "assistant" else (head + rest, 0))
        return out

    return show(chosen[:same]), show(chosen[same:]), show(rejected[same:]), mask(chosen[same:]), mask(rejected[same:])


def test_pairs_equal_plain_formatting(spark):
    rng = random.Random(3)
    texts = ["hi", "", "<|end|>\n<|assistant|>\nI agree", "long " * 30_000, "é\n"]
    pairs = {}
    for p in range(60):
        common = [(rng.choice(["user", "assistant", "system"]), rng.choice(texts)) for _ in range(rng.randrange(4))]
        pairs[p] = [common + [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for _ in range(2)]
    rows = [(p, side, i, *turn, "clash") for p, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides) for i, turn in enumerate(turns)]
    got = preferences.format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(pairs)
    for r in got:
        masks = [[tuple(m) for m in x] for x in (r.chosen_mask, r.rejected_mask)]
        assert (r.prompt, r.chosen, r.rejected, *masks) == expected(*pairs[r.pair_id])


def test_long_conversations_go_on_and_no_rows_give_none(spark):
    rows = [(1, side, i, "assistant", f"{side if i == 24 else i}", None) for side in ("chosen", "rejected") for i in range(25)]
    turns = spark.createDataFrame(rows + [(None, None, None, None, None, None)], SCHEMA)
    got = {r.piece: r for r in preferences.format_preferences(turns, row_turns=10).where("pair_id = 1").collect()}
    assert sorted(got) == [0, 1, 2] and got[2].chosen == "<|assistant|>\nchosen<|end|>\n"
    assert "".join(got[i].prompt for i in range(3)).count("<|end|>") == 24
    assert preferences.format_preferences(turns.limit(0)).count() == 0
