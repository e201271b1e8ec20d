"""Plain Python versions of the corpus operators, for small inputs."""

import re

import xxhash

WHITE = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WHITE.findall(text or "")


def removed_words(docs, size):
    """{doc_id: (words, kept words)} when runs of size words that started earlier go."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        w = words(text)
        gone = set()
        for i in range(len(w) - size + 1):
            run = tuple(w[i:i + size])
            if run in seen:
                gone.update(range(i, i + size))
            seen.add(run)
        out[doc_id] = (len(w), [x for i, x in enumerate(w) if i not in gone])
    return out


def item_hits(docs, items, size):
    """{doc_id: (words, hit words, sorted ids of items met)}."""
    runs = {}
    for item_id, text in items:
        w = ALNUM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - size + 1)) if w else ():
            runs.setdefault(tuple(w[i:i + size]), set()).add(str(item_id))
    lengths = {len(r) for r in runs}
    out = {}
    for doc_id, text in docs:
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, met = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                found = runs.get(tuple(w[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    met |= found
        out[doc_id] = (len(w), len(hit), sorted(met))
    return out


def near_copies(docs, shingle, max_bits):
    """{doc_id: (fingerprint, smallest id linked to it)}, every pair compared."""
    prints = {}
    for doc_id, text in docs:
        w = WHITE.findall((text or "").translate(LOWER))
        runs = [" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[i] < group[j] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    group[j], changed = group[i], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}
