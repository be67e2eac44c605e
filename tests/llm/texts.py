"""Documents made up for the tests: odd rows of every kind, and groups of near copies."""

import random

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, part int, size_class int, n long, component_id long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_documents(spark):
    rng = random.Random(1)
    long = " ".join(words(rng, 9000))
    texts = [None, "", " ", "\n\t", "one", "two words", "same text here", "same text here", "Ünïcode — “quotes” 漢字 🙂",
             "tab\tand\x0bfeed  double", "<|endoftext|> as text", "x" * 5000, long, long + " end",
             " ".join(words(rng, 60)) + ".", "it's 12,5 % \x1c odd\x85", "▁ in ▁▁text"]
    rows = [(i, t, "xx", 1, 2, 3, 4) for i, t in enumerate(texts)]
    rows += [rows[6], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def near_copies(spark, groups: int = 12, copies: int = 30):
    """Groups of copies with a few words changed, unlike texts that share a passage, and short texts."""
    rng = random.Random(2)
    passage, texts = words(rng, 50), []
    for g in range(groups):
        base = words(rng, 90)
        for _ in range(copies if g < 3 else rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(40)]
    texts += ["a b c", "A b  c", "a b d", "a b c d e", "a b c d e f", "", None]
    rng.shuffle(texts)
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
