"""Invented prose for tests."""

from __future__ import annotations

import random


def invented_text(rnd: random.Random, words: int) -> str:
    """Sentences of invented words."""
    syllables = "ba ke li mo nu ra se ti vo za ple gri sto".split()
    out = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 11 == 10 else "") + ("\n" if i % 40 == 39 else "") for i, w in enumerate(out)).replace("\n ", "\n")
