"""Plain Python versions of the corpus jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

WHITE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def components(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def simhash(docs):
    prints = {}
    for i, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + n]).encode(), 42) for k in range(len(words) - n + 1)] if n else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    distinct = sorted(set(prints.values()))
    near = [(a, b) for k, a in enumerate(distinct) for b in distinct[k + 1:] if (a ^ b).bit_count() <= 3]
    group = components(distinct, near)
    first = {}
    for i, p in prints.items():
        first[group[p]] = min(i, first.get(group[p], i))
    return {(i, f"{p:016x}", first[group[p]]) for i, p in prints.items()}


def substrings(docs, window=35):
    words = [(i, WORD.findall(text or "")) for i, text in docs]
    seen = Counter(tuple(w[k:k + window]) for _, w in words for k in range(len(w) - window + 1))
    out = set()
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] > 1:
                gone.update(range(k, k + window))
        out.add((i, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    return out


def lines(docs, min_chars=20, min_documents=3):
    holders = defaultdict(set)
    split = [(i, (text or "").split("\n")) for i, text in docs]
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, own in split:
        for line in own:
            holders[key(line)].add(i)
    out = set()
    for i, own in split:
        kept = [x for x in own if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        out.add((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    return out


def urls(pages, rules):
    out = set()
    for i, url in pages:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        out.add((i, host, path, best[1], best[2]))
    return out


def unigrams(docs):
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score) of every text."""
    tokens = [(i, zlib.crc32(str(i).encode()) % 7 == 2, [*WORD.findall((text or "").translate(LOWER)), None]) for i, text in docs]
    count = Counter(w for _, held, own in tokens if not held for w in own)
    total, kinds = sum(count.values()), len(count)
    return {i: (held, len(own), sum(count[w] > 0 for w in own), total,
                sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own)) for i, held, own in tokens}
