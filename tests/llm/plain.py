"""Plain-Python versions of the corpus operators, for comparison on small inputs."""

import hashlib
import re
from collections import defaultdict

import xxhash


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def ascii_lower(text: str) -> str:
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def simhash(text, words=3):
    parts = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not parts:
        return 0
    k = min(words, len(parts))
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + k]).encode(), 42) for i in range(len(parts) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_components(texts: dict, radius=3) -> dict:
    marks = {i: simhash(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (marks[i] ^ marks[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (f"{marks[i]:016x}", top(i)) for i in ids}


def shared_lines(texts: dict, min_chars=40, min_docs=5) -> dict:
    keys = {i: [ascii_lower(line.strip(" \t\n\x0b\f\r")) for line in (t or "").split("\n")] for i, t in texts.items()}
    docs = defaultdict(set)
    for i, own in keys.items():
        for k in own:
            docs[k].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(k) < min_chars or len(docs[k]) < min_docs or i == max(docs[k])]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept).encode()))
    return out


def secrets(text) -> dict:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    text = text or ""
    return {
        "assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24],
    }


def secret_row(text) -> tuple:
    found = secrets(text)
    rows = sorted((a, n, b) for n, kind in enumerate(found) for a, b in found[kind])
    listed = ",".join(f"{list(found)[n]}:{a}:{b}" for a, n, b in rows)
    return (*map(len, found.values()), sha(listed.encode()))


def repeated_bytes(texts: dict, length=100) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            s = data[p : p + length]
            if s in seen:
                gone[p : p + length] = b"\x01" * length
            seen.add(s)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out[i] = (len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def hard_negatives(rows: dict, anchors, positives=5, negatives=5, lowest=80) -> set:
    """``rows`` maps vec_id to label and whole-number vector."""
    out = set()
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:positives]:
            hard = [i for i in order if rows[i][0] != rows[a][0] and lowest * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(hard[:negatives], 1)}
    return out


def periodic_runs(words: list, shortest=6, times=4) -> list:
    """(start, length, period) of every run, by start and period."""
    out = []
    for p in range(1, len(words) // times + 1):
        same = "".join("10"[a != b] for a, b in zip(words, words[p:]))
        for m in re.finditer("1+", same):
            run = words[m.start() : m.end() + p]
            if len(run) >= max(shortest, times * p) and not any(run[:-q] == run[q:] for q in range(1, p)):
                out.append((m.start(), len(run), p))
    return sorted(out, key=lambda r: (r[0], r[2]))
