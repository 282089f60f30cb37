"""Plain single-process models of what the corpus operators must return."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def secrets(text: str | None) -> tuple[int, int, int, str]:
    """Counts of assignments, access keys and hex runs, and the digest of their spans."""
    text, found = text or "", []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    kinds = Counter(k for _, k, _ in found)
    return kinds[0], kinds[1], kinds[2], sha(",".join(s for *_, s in sorted(found)))


def repeated_words(texts: dict, window: int = 35) -> dict:
    """Per document: words, words in a window that also starts elsewhere, digest of the rest."""
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def repeated_bytes(texts: dict, window: int = 100) -> dict:
    """Per document: bytes, bytes in a string that also starts earlier, runs of those, digest of the rest."""
    seen, out = set(), {}
    for d in sorted(texts):
        data = (texts[d] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            piece = data[i:i + window]
            if piece in seen:
                gone[i:i + window] = b"\1" * window
            seen.add(piece)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[d] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def components(links, nodes) -> dict:
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def shingle_sets(texts: dict, size: int = 5) -> dict:
    out = {}
    for d, t in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        out[d] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    return out


def similar_components(texts: dict) -> dict:
    """Per document: size of its shingle set and the smallest document linked to it."""
    sets, holders = shingle_sets(texts), defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = Counter(p for ds in holders.values() for p in combinations(sorted(ds), 2))
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    comp = components(links, sets)
    return {d: (len(sets[d]), comp[d]) for d in sets}
