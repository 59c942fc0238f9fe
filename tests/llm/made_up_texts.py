"""Made-up texts with copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n ", "a", "a", "!!! 123", "caf\u00e9 \u6f22\u5b57 \U0001f600", "word " * 3000]


def corpus(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefg\u00e9", k=draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passages = [prose(40) for _ in range(4)]
    texts = [prose(draw.randint(1, 60)) + " " + draw.choice(passages)[draw.randint(0, 40) :] + "\n" + prose(draw.randint(0, 60)) for _ in range(60)]
    edited = texts[0].split(" ")
    edited[len(edited) // 2] = "changed"
    return [*texts, texts[1], texts[2], " ".join(edited), "ab" * 400, *ODD_TEXTS]
