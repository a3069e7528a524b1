"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, score double, label string, lines int, spans int, row int, key string")
ODD = [None, "", " \n ", "...", "one", "A b\x1cc", "Ünï çødé — ok", "x" * 70_000, "same line\n" * 3]


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def texts() -> list[str | None]:
    """Distinct texts, near copies, exact copies in other case, shared passages, and odd ones."""
    out: list[str | None] = [" ".join(words(i, 60 + i)) + "\n" + " ".join(words(100 + i, 30)) for i in range(20)]
    for i in range(6):
        own = out[i].split(" ")
        own[10 + i] = "changed"
        out.append(" ".join(own))
    passage = " ".join(words(999, 40))
    out += [f"{' '.join(words(500 + i, 25))} {passage} {' '.join(words(600 + i, 25))}" for i in range(4)]
    return [*out, out[0].upper(), out[1], *ODD, *ODD[:3]]


def corpus(spark, rows: list[str | None] | None = None):
    """The texts as a table with columns whose names operators use themselves."""
    rows = texts() if rows is None else rows
    sources = ["b", "a", None, "c", "a"]
    data = [(i, t, "en" if i % 3 else None, sources[i % 5], len(t or ""), 1, 0.5, "l", 2, 3, 4, "k")
            for i, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)
