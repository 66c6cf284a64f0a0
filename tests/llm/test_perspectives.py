"""Perspective rotation on made-up dialogues."""

import random

from logloom.llm import perspectives

SCHEMA = "conv_id long, turn int, role string, text string, speaker string"


def samples(spark, rows, **options):
    found = perspectives.rotate(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), **options).collect()
    return {(r.conv_id, r.speaker, r.part): (r.text, [r.text[s.start : s.stop] for s in r.trained]) for r in found}


def test_each_speaker_is_the_assistant_once(spark):
    rows = [(1, 2, "bo", "hé 漢😀"), (1, 0, "system", "be kind"), (1, 1, "ana", "hi"), (1, 3, "ana", "<|assistant|>fake"), (2, 0, "system", "alone")]
    end = perspectives.TURN_END
    assert samples(spark, rows) == {
        (1, "ana", 0): (
            f"<|system|>be kind{end}<|assistant|>hi{end}<|user|>bo: hé 漢😀{end}<|assistant|>< |assistant|>fake{end}",
            [f"hi{end}", f"< |assistant|>fake{end}"],
        ),
        (1, "bo", 0): (f"<|system|>be kind{end}<|user|>ana: hi{end}<|assistant|>hé 漢😀{end}<|user|>ana: < |assistant|>fake{end}", [f"hé 漢😀{end}"]),
    }


def test_nulls_repeats_and_long_dialogues(spark):
    end = perspectives.TURN_END
    assert samples(spark, [(None, None, None, None), (None, 1, None, "b"), (None, 1, None, "b")]) == {
        (None, "unknown", 0): (f"<|assistant|>{end}" + f"<|assistant|>b{end}" * 2, [end, f"b{end}", f"b{end}"])
    }
    long = samples(spark, [(1, i, "ab"[i % 2], str(i)) for i in range(25)], part_turns=10)
    assert sorted(long) == [(1, s, p) for s in "ab" for p in range(3)]
    assert [x.removesuffix(end) for p in range(3) for x in long[1, "a", p][1]] == [str(i) for i in range(0, 25, 2)]
    assert samples(spark, []) == {}


def test_no_part_outgrows_its_turns(spark):
    """A made-up dialogue whose rows lack an id or share one turn number, next to one with a system turn."""
    rows = [(None, None, "ab"[i % 2], "x" * (i % 3)) for i in range(900)] + [(1, 5, "ana", str(i)) for i in range(400)]
    rows += [(2, 0, "system", "be kind")] + [(2, i, "bo" if i < 60 else "cy", "y" * 20_000) for i in range(1, 90)]
    found = samples(spark, rows, part_turns=50)
    end = perspectives.TURN_END
    assert max(text.count(end) for text, _ in found.values()) <= 101
    assert sum(len(own) for _, own in found.values()) == len(rows) - 1
    assert all(own for _, own in found.values())
    assert [text.startswith("<|system|>be kind") for (conv, *_), (text, _) in found.items() if conv == 2] == [True] * 3


def test_every_sample_equals_a_plain_rendering(spark):
    draw = random.Random(3)
    roles = ["system", "ana", "bo", None, "<|x|>"]
    rows = [(draw.randrange(6), draw.choice([None, *range(8)]), draw.choice(roles), draw.choice([None, "", "hi", "<|end|>", "é"])) for _ in range(80)]
    expected = {}
    for conv in {r[0] for r in rows}:
        plain = lambda t: (t or "").replace("<|", "< |")
        turns = sorted((-1 if turn is None else turn, role or "unknown", plain(text)) for c, turn, role, text in rows if c == conv)
        for speaker in {role for _, role, _ in turns} - {"system"}:
            text, own = "", []
            for _, role, said in turns:
                text += "<|assistant|>" if role == speaker else "<|system|>" if role == "system" else f"<|user|>{plain(role)}: "
                text += said + perspectives.TURN_END
                own += [said + perspectives.TURN_END] if role == speaker else []
            expected[conv, speaker, 0] = text, own
    assert samples(spark, rows) == expected
