import random

from threadmill.functions.phrases import WORD, Phrases, find_spans, phrase_key

ODD_WORDS = ["Σας", "ΟΔΟΣ", "İstanbul", "straße", "STRASSE", "é", "éa", "ﬁn", "x9", "one", "One", "TWO", "two", "Ǆ"]


def every_run(sentence, keys):
    words = [m.span() for m in WORD.finditer(sentence)]
    runs = {(a, b) for i, (a, _) in enumerate(words) for _, b in words[i:]}
    return sorted((a, b, phrase_key(sentence[a:b])) for a, b in runs if phrase_key(sentence[a:b]) in keys)


def test_spans_match_a_try_of_every_run():
    draw = random.Random(5)

    def text(most):
        return "".join(draw.choice(ODD_WORDS) + draw.choice([" ", ". ", "-", ".", "_"]) for _ in range(draw.randint(1, most)))

    found = 0
    for _ in range(3000):
        phrases = [text(3)[:-1].strip(".") for _ in range(8)]
        sentence = text(12)
        spans = find_spans(sentence, Phrases(phrases), False)
        assert [(s["start"], s["end"], s["key"]) for s in sorted(spans, key=lambda s: (s["start"], s["end"]))] == every_run(sentence, set(map(phrase_key, phrases)))
        found += len(spans)
    assert found > 1000
    assert find_spans(None, Phrases(["a"]), True) is None and find_spans("", Phrases([]), True) == []
