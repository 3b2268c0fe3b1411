"""Plain-Python statements of what the corpus operators must find, one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(inside), len(words) < 10 or 100 * len(inside) > 20 * len(words))


def secrets(text):
    text = text or ""
    found = []
    for m in re.finditer(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                         r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ("assign", "access", "hex")
    spans = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found))
    return tuple(sum(k == x for _, k, _ in found) for x in range(3)), spans, hashlib.sha256(spans.encode()).hexdigest()


def licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    found = []
    for label, phrase in (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"),
                          ("mit", "mit license")):
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    width = min(5, len(words))
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def groups(texts):
    """Of each text: set size and the smallest place reachable over pairs that overlap by 85 percent."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return [(len(s), top(k)) for k, s in enumerate(sets)]


def personal(text):
    """Counts by kind, and all spans as text, by the plain patterns."""
    text = text or ""

    def luhn(d):
        own = [int(x) for x in d[::-1]]
        return sum(x if k % 2 == 0 else x * 2 - 9 * (x > 4) for k, x in enumerate(own)) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found)
    return tuple(sum(k == x for k, _ in found) for x in ("email", "ip", "card", "phone")), spans


def tiled(item, text, least=5):
    """Words of ``item`` covered by greedy tiles, the longest common stretches first."""
    free, open_ = [True] * len(item), [True] * len(text)
    for size in range(min(len(item), len(text)), least - 1, -1):
        for t in range(len(text) - size + 1):
            for k in range(len(item) - size + 1):
                if all(open_[t:t + size]) and all(free[k:k + size]) and item[k:k + size] == text[t:t + size]:
                    free[k:k + size] = open_[t:t + size] = [False] * size
    return free.count(False)
