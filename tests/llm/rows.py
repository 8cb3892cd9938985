"""Small made-up corpora with the oddities that real ones have."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, row_key string, n_words string"


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, shared passages, null and empty ones; the last columns clash with results."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Éa", "x#y", "the", "a\u00a0b"]
    passage = pick.choices(words, k=60)
    texts: list[str | None] = [None, "", "  \n ", "one", "one two", "one two three", "a b " * 40, "a " * 45]
    while len(texts) < n:
        own = pick.choices(words, k=pick.randint(5, 120))
        kind = len(texts) % 6
        if kind == 0 and texts[-1]:
            own = texts[-1].split(" ")
        elif kind == 1:
            own = own[:20] + passage[pick.randint(0, 20) :] + own[20:]
        elif kind == 2 and texts[-1]:
            own = texts[-1].split(" ")
            own[len(own) // 2] = "changed"
        for i in range(7, len(own), 9):
            own[i] = own[i].strip() + "\n" if kind == 3 else own[i]
        texts.append(" ".join(own))
    order = list(range(n))
    pick.shuffle(order)
    return [(i, texts[i], "k", "n") for i in order]
