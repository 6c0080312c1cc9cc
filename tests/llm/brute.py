"""Plain Python versions of the text operators, for small inputs: one loop per rule."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORD = re.compile("[^\x20\x09-\x0d]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact(docs: list[tuple]) -> set[tuple]:
    """(doc_id, keep_id, group_size, kept, text_sha256) of each row."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    out = set()
    for text, rows in groups.items():
        keep = min(rows)[1]
        out |= {(i, keep, len(rows), i == keep, sha(text)) for _, i in rows}
    return out


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def near(docs: list[tuple], percent: int) -> set[tuple]:
    """(doc_id, n_shingles, component_id, kept) of each row, comparing all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j in set().union(*(holders[x] for x in s)) if s else ():
            if j < i and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def substring(docs: list[tuple], window: int) -> set[tuple]:
    """(doc_id, n_words, n_removed, kept_sha256) of each row."""
    words = [(i, WORD.findall(t or "")) for i, t in docs]
    count = defaultdict(int)
    for _, w in words:
        for k in range(len(w) - window + 1):
            count[tuple(w[k:k + window])] += 1
    out = set()
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if count[tuple(w[k:k + window])] > 1:
                gone.update(range(k, k + window))
        out.add((i, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    return out


def lines(docs: list[tuple]) -> set[tuple]:
    """(doc_id, n_lines, n_dropped, kept_sha256) of each row."""
    split = {i: (t or "").split("\n") for i, t in docs}
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(UPPER)
    holders = defaultdict(set)
    for i, ls in split.items():
        for line in ls:
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = set()
    for i, ls in split.items():
        kept = [x for x in ls if key(x) not in holders or min(holders[key(x)]) == i]
        out.add((i, len(ls), len(ls) - len(kept), sha("\n".join(kept))))
    return out


TEST_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_words(text: str | None) -> list[str]:
    return TEST_WORD.findall((text or "").translate(UPPER))


def test_passages(docs: list[tuple], benchmark: list[tuple], window: int) -> list[tuple]:
    """(doc_id, n_words, hit word numbers, item IDs) of each row, looking up every window."""
    patterns = defaultdict(set)
    for item, text in benchmark:
        words = test_words(text)
        length = min(window, len(words))
        for k in range(len(words) - length + 1) if words else ():
            patterns[tuple(words[k:k + length])].add(item)
    out = []
    for i, text in docs:
        words, hit, items = test_words(text), set(), set()
        for length in {len(p) for p in patterns}:
            for k in range(len(words) - length + 1):
                found = patterns.get(tuple(words[k:k + length]))
                if found:
                    hit.update(range(k, k + length))
                    items |= found
        out.append((i, len(words), tuple(sorted(hit)), tuple(sorted(map(str, items)))))
    return out


def runs(words: list[str], min_exponent: int, min_length: int) -> list[tuple]:
    """(start, length, period) of each run, trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        k = 0
        while k + q < n:
            end = k
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - k >= q:  # the smallest period comes first and names the run
                found.setdefault((k, end + q - k), q)
            k = end + 1
    return sorted((s, length, q) for (s, length), q in found.items()
                  if length >= max(min_length, min_exponent * q))


def phrases(docs: list[tuple], min_count: int, percent: int, limit: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases, counting every one."""
    count, total = defaultdict(int), defaultdict(int)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    count[lang, tuple(words[k:k + size])] += 1
    frequent = {key: a for key, a in count.items() if a >= min_count}
    absorbed = set()
    for (lang, p), a in frequent.items():
        for size in range(2, len(p)):
            for k in range(len(p) - size + 1):
                if 100 * a >= percent * count[lang, p[k:k + size]]:
                    absorbed.add((lang, p[k:k + size]))
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in absorbed:
            score, _, l, r = min((2_000_000 * a // (count[lang, p[:k]] + count[lang, p[k:]]), k,
                                  count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, rows in found.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:limit], 1)]
