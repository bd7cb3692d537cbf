import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
import tokenizers

from threadmill.llm import alignment, jobs

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plainly(texts):
    """Align whole texts with the tokenizers' own libraries, comparing every pair of tokens."""
    a_model = tokenizers.Tokenizer.from_file(BYTE_FILE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    rows, counts = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        spelled_a = [bytes(letter[c] for c in a_model.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(spelled_a) != data or b"".join(spelled_b) != data:
            rows.append(([], [], "", []))
            continue
        ends_a, ends_b = (list(accumulate(map(len, s))) for s in (spelled_a, spelled_b))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        links = [
            (b[y], a[x])
            for x in range(len(a))
            for y in range(len(b))
            if max(ends_a[x] - len(spelled_a[x]), ends_b[y] - len(spelled_b[y])) < min(ends_a[x], ends_b[y])
        ]
        counts.update(links)
        rows.append((a, b, ";".join(groups), links))
    best = {}
    for (b, _), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (
            len(a),
            len(b),
            groups.count("|"),
            len(links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
        )
        for a, b, groups, links in rows
    ]


def made_up_texts():
    rng = random.Random(5)
    parts = ["a", "b ", " ", "  ", "\n", " \n", "é", "the ", "'s", "12", "!", "日本", "\t", "😀", "Hello ", "\r\n", "-", " ", "reading ", "unlikely "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(300)]
    return [*texts, None, "", " ", "  ", "x▁y z", "<|endoftext|> </s> <s>", "<0x41>", "\x00", "word " * 300, texts[0]]


def test_job_equals_pairwise_comparison_of_whole_texts(spark, scratch_dir):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.document_alignment(spark, scratch_dir).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found]
    assert got == plainly(texts)


def test_joined_counts_equal_held_counts(spark):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(made_up_texts()[-40:])], "doc_id long, text string, n_best int")
    aligned = alignment.align_texts(docs, BYTE_FILE, PIECE_FILE)
    counts = alignment.link_counts(aligned)
    held, joined = (sorted(map(tuple, alignment.weigh_links(aligned, counts, n).collect()), key=str) for n in (10**6, 0))
    assert held == joined and len(held) == 40


def test_no_documents(spark):
    aligned = alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE)
    assert alignment.weigh_links(aligned, alignment.link_counts(aligned)).count() == 0
