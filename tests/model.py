"""A slow, obviously-correct Python model of the matching rules, for comparisons."""

from __future__ import annotations

import re

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@\\^_`{|}~"
_TO_SPACE = str.maketrans({c: " " for c in PUNCTUATION})
TIERS = (10, 15, 20, 25, 30, 35, 40, 45)


def title_case(s):
    if s is None:
        return None
    low = s.lower()
    return "".join(ch.title() if i == 0 or low[i - 1] == " " else ch for i, ch in enumerate(low))


def normalize(s):
    if s is None:
        return None
    s = title_case(s).translate(_TO_SPACE).replace("avenue", " ")
    return re.sub(r"[ \t\n\r\x0b\f]+", " ", s).strip(" ")


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def tier_of(d: int, n: int, tiers=TIERS):
    return next((t for t in sorted(tiers) if 100 * d <= t * n), None)


def candidates(key, gaz_keys, max_tier=45):
    """All (edits, name) within the budget for one residue key."""
    c, n = key
    if c is None or n is None or not n:
        return []
    out = []
    for gc, g in gaz_keys:
        if gc != c or g is None:
            continue
        d = levenshtein(n, g)
        if d > 0 and 100 * d <= max_tier * len(n):
            out.append((d, g))
    return sorted(out)


def tiered(keys, gaz_keys, tiers=TIERS):
    """{input key: (gazetteer name, tier)} by the cascade rules."""
    gaz = set(gaz_keys)
    out = {}
    for c, n in keys:
        if c is None or n is None:
            continue
        if (c, n) in gaz:
            out[(c, n)] = (n, 0)
            continue
        cands = candidates((c, n), gaz, max(tiers))
        if cands:
            d, g = cands[0]
            out[(c, n)] = (g, tier_of(d, len(n), tiers))
    return out
