"""Mentions and co-occurrence triples against a plain-Python version of their rules."""

import re
import unicodedata

from threadmill.plans.extraction import ClaimGraphInputs


def _find_all(sentence, phrases):
    """Every whole-word, case-insensitive occurrence (start, end, phrase) by substring search."""
    low = sentence.lower()
    out = []
    for p in phrases:
        start = 0
        while (i := low.find(p, start)) >= 0:
            j = i + len(p)
            if (i == 0 or not sentence[i - 1].isalnum()) and (j == len(sentence) or not sentence[j].isalnum()):
                out.append((i, j, p))
            start = i + 1
    return out


def test_mentions_and_triples_match_brute_force(spark, tables_dir):
    # Made-up salt for the test.
    run = ClaimGraphInputs(spark, tables_dir, salt="test-salt")
    silver = run.silver.select("id", "subreddit", "body").collect()
    aliases = {}
    for r in run.table("gazetteer").collect():
        aliases.setdefault(r.alias.lower(), set()).add((r.name, r.type))
    expected, sentences = set(), {}
    for row in silver:
        text = unicodedata.normalize("NFC", row.body or "")
        for no, raw in enumerate(re.split(r"(?<=[.!?])(?= |$)", text)):
            sent = raw.strip()
            if not sent:
                continue
            cands = sorted(_find_all(sent, aliases), key=lambda x: (-(x[1] - x[0]), x[0]))
            taken = [False] * len(sent)
            for i, j, p in cands:
                if not any(taken[i:j]):
                    taken[i:j] = [True] * (j - i)
                    for name, typ in aliases[p]:
                        expected.add((row.id, row.subreddit, no, i, sent[i:j], name, typ))
            sentences[(row.id, row.subreddit, no)] = sent
    got = {tuple(r) for r in run.mentions().collect()}
    assert got == expected

    cues = {}
    for r in run.table("word_cues").collect():
        if r.role == "relation":
            cues.setdefault(r.cue.lower(), []).append((r.rel_type, r.weight))
    by_sentence = {}
    for m in expected:
        by_sentence.setdefault(m[:3], []).append(m)
    triples = {}
    for key, ms in by_sentence.items():
        occ = _find_all(sentences[key], cues)
        for a in ms:
            for b in ms:
                if a[5] == b[5]:
                    continue
                for ci, cj, cp in occ:
                    if ci >= a[3] + len(a[4]) and cj <= b[3]:
                        for rel, w in cues[cp]:
                            k = key + (a[5], a[6], rel, b[5], b[6])
                            triples[k] = max(triples.get(k, -1.0), w)
    got_t = {tuple(r)[:8]: r.relation_conf for r in run.cooccurrences().collect()}
    assert got_t == triples


def test_languages_match_brute_force(spark, tables_dir):
    import regex

    from threadmill.plans import cleaning

    # Made-up salt for the test.
    texts = cleaning.normalized_texts(spark, tables_dir, salt="test-salt").collect()
    profiles = {}
    for r in spark.read.parquet(f"{tables_dir}/lang_profiles.parquet").collect():
        profiles.setdefault(r.token, {})[r.lang] = r.weight
    expected = {}
    for r in texts:
        scores = {}
        for tok in regex.findall(r"\p{L}+", unicodedata.normalize("NFC", r.body or "").lower()):
            for lang, w in profiles.get(tok, {}).items():
                scores[lang] = scores.get(lang, 0.0) + w
        best = min(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[0] if scores else None
        expected[(r.id, r.subreddit)] = best
    got = {(r.id, r.subreddit): r.lang for r in cleaning.item_languages(spark, tables_dir, salt="test-salt").collect()}
    assert got == expected
