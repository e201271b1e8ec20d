"""Alignment of two tokenizers against whole texts encoded and aligned one by one."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from clinarc.llm.token_alignment import Tokenizers, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a int"  # the last column clashes with one of the result


def texts():
    """Made-up texts with odd white space, symbols and scripts among them."""
    rng = random.Random(5)
    parts = ["the", "Wörter", "don't", "naïve", "  ", "\n", "\t", " ", " ", "’s", "“quoted”", "<|endoftext|>", "</s>", "12345", "日本語", "мир", "🙂", "x" * 50, "...", "\u0085", "\x1c", "ing", "\0"]
    out = [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(80)] + ["".join(rng.choices(parts, k=9)) for _ in range(80)]
    return [*out, out[0], out[0], "", None, " ", "  ", "a ", "a  ", " a", "\n", "mark ▁ inside", "word " * 3000]


def brute(all_texts):
    both, byte_level = Tokenizers(*(open(f, "rb").read() for f in FILES)), Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    aligned, links = [], Counter()
    for text in all_texts:
        first = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        second = both.second.encode(text or "")
        spelled = [b"".join(both.bytes[0][i] for i in first), b"".join(both.bytes[1][i] for i in second)]
        if not text or spelled != [(" " + text).encode()] * 2:
            aligned.append(([], [], [], []))
            continue
        ends = []
        for ids, known in ((first, both.bytes[0]), (second, both.bytes[1])):
            at, found = 0, {}
            for n, i in enumerate(ids):
                at += len(known[i])
                found[at] = n
            ends.append(found)
        groups, mine, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            a, b = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, first[i:a + 1])) + "|" + ",".join(map(str, second[j:b + 1])))
            mine.append((first[a], second[b]))
            i, j = a + 1, b + 1
        links.update(mine)
        aligned.append((first, second, groups, mine))
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(g), len(m), sum(links[p] == best[p[1]] for p in m), sum(links[p] for p in m), ";".join(g)) for a, b, g, m in aligned]


def test_alignment_equals_whole_texts(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], SCHEMA).repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs, *FILES).collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    for i, expected in enumerate(want):
        assert got[i] == expected, repr(rows[i])


@pytest.mark.parametrize("rows", [[], [(None, None, 1)], [(None, "same", 1), (None, "same", 2)]])
def test_empty_tables_and_rows_without_id(spark, rows):
    got = align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert [r["count_sum"] for r in got] == [{0: 0, 4: 2}[len(r[1] or "")] for r in rows]
