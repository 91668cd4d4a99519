"""Plain Python statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(s: str | bytes) -> str:
    return hashlib.sha256(s.encode() if isinstance(s, str) else s).hexdigest()


def quality_measures(text: str | None) -> dict:
    ws = WORD.findall(text or "")
    windows = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    n = len(ws)
    return {"n_words": n, "word_chars": sum(map(len, ws)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
            "base_failed": n < 50 or 100 * len(inside) > 50 * n}


def line_key(line: str) -> str:
    return line.strip(BLANKS).translate(LOWER)


def without_shared_lines(docs: dict[int, str | None]) -> dict[int, tuple]:
    held = defaultdict(set)
    for d, t in docs.items():
        for x in (t or "").split("\n"):
            held[line_key(x)].add(d)
    out = {}
    for d, t in docs.items():
        lines = (t or "").split("\n")
        keep = [x for x in lines
                if len(k := line_key(x)) < 20 or len(held[k]) < 3 or max(held[k]) == d]
        out[d] = (len(lines), len(lines) - len(keep), sha("\n".join(keep)))
    return out


def contamination(docs: dict[int, str | None], items: list[tuple[int, str | None]]) -> dict[int, tuple]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, t in items:
        ws = split(t)
        n = min(13, len(ws))
        for i in range(len(ws) - n + 1 if ws else 0):
            windows[tuple(ws[i:i + n])].add(str(item))
    out = {}
    for d, t in docs.items():
        ws, hit, found = split(t), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(ws) - n + 1):
                if w := windows.get(tuple(ws[i:i + n])):
                    found |= w
                    hit |= set(range(i, i + n))
        out[d] = (len(ws), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(ws))
    return out


def simhash(text: str | None) -> int:
    ws = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)] or ([" ".join(ws)] if ws else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(docs: dict[int, str | None], bits: int = 2) -> dict[int, tuple[str, int]]:
    prints = {d: simhash(t) for d, t in docs.items()}
    root = {p: p for p in prints.values()}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    values = sorted(root)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= bits:
                root[top(a)] = top(b)
    least = {}
    for d, p in prints.items():
        least[top(p)] = min(d, least.get(top(p), d))
    return {d: (f"{p:016x}", least[top(p)]) for d, p in prints.items()}


def repeated_bytes(docs: dict[int, str | None], length: int = 100) -> dict[int, tuple]:
    seen, out = set(), {}
    for d in sorted(docs):
        b = (docs[d] or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out[d] = (len(b), sum(gone), runs, sha(bytes(c for c, g in zip(b, gone) if not g)))
    return out


def source_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        w = sum(weight[s] for s in order if s not in full)
        t = {s: most * sizes[s] if s in full else left * weight[s] / w for s in order}
        over = {s for s in order if s not in full and t[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return t
        full |= over


def repeating_passages(ws: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by testing each period."""
    found = {}
    for q in range(1, len(ws) // repeats + 1):
        i = 0
        while i + q < len(ws):
            j = i
            while j + q < len(ws) and ws[j] == ws[j + q]:
                j += 1
            if j - i + q >= max(least, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def shingle_components(docs: dict[int, str | None], percent: int = 85) -> dict[int, tuple]:
    sets = {}
    for d, t in docs.items():
        ws = WORD.findall((t or "").translate(LOWER))
        sets[d] = {tuple(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))} if ws else set()
    root = {d: d for d in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d], root[d] == d) for d in docs}


def best_documents(docs: dict[int, str | None], question: str, k: int) -> list[tuple[int, int, int]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    terms = {d: Counter(split(t)) for d, t in docs.items() if split(t)}
    n_docs, n_terms = len(terms), sum(sum(c.values()) for c in terms.values())
    held = Counter(x for c in terms.values() for x in c)
    scores = []
    for d, c in terms.items():
        m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 12 * m))
                    for x in split(question) if c[x])
        if score > 0:
            scores.append((-score, d))
    return [(i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
