"""Texts made up for the tests: odd ones and invented prose."""

import random

ODD = [
    None, "", " ", "\n\t \x0b\x0c\r", "a", "A", "it's we're I'll", "caf\u00e9 cafe\u0301 \u00c9T\u00c9", "x\xa0y\u2003z", "a\x1cb", "1234 5-6 7.8",
    "<|endoftext|> in<|startoftext|>side <|endoftext|", "aaaa aaaaaaa aaa", "\U0001f600 \u4f60\u597d \u0130stanbul \u1e9e", "\x00nul", "don't!!! ### $$$ | & <b>",
    "one line\none line\n\none line", "word " * 400, "z" * 5000, "UPPER CASE SHOUTING " * 10,
]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    stems = [random.Random(k).choice("bcdfglmnprst") + random.Random(k + 9999).choice("aeiou") for k in range(60)]
    names = ["".join(random.Random(k * 7 + 1).choices(stems, k=1 + k % 4)) for k in range(vocabulary)]
    text = [names[min(int(rng.paretovariate(0.7)) - 1, vocabulary - 1) if rng.random() < 0.5 else rng.randrange(vocabulary)] for _ in range(words)]
    return "".join(w + (".\n" if rng.random() < 0.05 else " ") for w in text)


def documents(spark, texts, **more):
    """A table like ``documents``; ``more`` adds constant columns."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({k: F.lit(v) for k, v in more.items()})
