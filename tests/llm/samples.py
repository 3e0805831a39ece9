"""Small invented corpora for the tests: short words, copies, near copies, odd white space, nulls and empty texts."""

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def corpus(seed=0, n=120, vocabulary=400, longest=120):
    """Rows (doc_id, text, source); many texts share passages, some are copies of others."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéßñ日", k=rnd.randint(1, 6))) for _ in range(vocabulary)]
    passages = [" ".join(rnd.choices(words, k=rnd.randint(15, 60))) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "One two", "a  b\x0bc\x0c\x00d", "x " * 300, "same\n" * 40, "é" * 500]
    while len(texts) < n:
        kind = rnd.random()
        if kind < 0.2 and len(texts) > 20:
            texts.append(rnd.choice(texts))
            continue
        if kind < 0.4 and len(texts) > 20:
            own = (rnd.choice(texts) or "").split(" ")
            own[rnd.randrange(len(own))] = rnd.choice(words)
            texts.append(" ".join(own))
            continue
        own = rnd.choices(words, k=rnd.randint(1, longest))
        if kind < 0.7:
            own.insert(rnd.randint(0, len(own)), rnd.choice(passages))
        texts.append("".join(w + rnd.choice([" ", " ", " ", "\n", ", ", "  "]) for w in own))
    order = list(range(n))
    rnd.shuffle(order)
    return [(i * 3, texts[at], f"host{i % 3}") for i, at in enumerate(order)]


def frame(spark, rows):
    """The corpus as a table with more columns, two of them named like columns that operators add."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id long, text string, source string, n_words int, quality string").repartition(3)
