"""Plain-Python statement of the cleaning chain and hashing, used as a reference in tests."""

import hashlib
import re
import unicodedata

RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def _word_char(c):
    return unicodedata.category(c)[0] in "LN" or c == "_"


def _strip(t):
    return " " + "".join(c if _word_char(c) else " " for c in (t or "")) + " "


def _lemma(w, nouns, exc):
    cands = ({w} | exc[w]) if w in exc else ({w} | {w[: len(w) - len(a)] + b for a, b in RULES if w.endswith(a)})
    keep = [c for c in cands if c in nouns]
    return min(keep, key=lambda c: (len(c), c != w, c)) if keep else w


def _runs(s):
    out, cur = [], ""
    for c in s + " ":
        if _word_char(c):
            cur += c
        else:
            if len(cur) >= 2:
                out.append(cur)
            cur = ""
    return out




def load_lexicon(root):
    import pyarrow.parquet as pq

    nouns = set(pq.read_table(f"{root}/noun_lemmas.parquet").column("lemma").to_pylist())
    exc = {}
    for r in pq.read_table(f"{root}/lemma_exceptions.parquet").to_pylist():
        exc.setdefault(r["form"], set()).add(r["lemma"])
    stop = {w.strip().lower() for w in pq.read_table(f"{root}/stop_words.parquet").column("word").to_pylist()}
    return nouns, exc, stop


def tokens(text, nouns, exc, stop):
    s = re.sub(r"\s+", " ", re.sub(r"\s+[a-zA-Z]\s+", " ", _strip(text)))
    lem = [_lemma(w, nouns, exc) for w in s.lower().split()]
    return [x for x in _runs(" ".join(lem)) if x not in stop]


def token_hash(t):
    return int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16)
