"""Small made-up texts with odd rows, and the tokenizer folder named by TOKENIZER_DIR."""

from __future__ import annotations

import random

import pytest

ODD = [None, "", " \n\t ", "One", "one", "<|endoftext|> in  a text\r\n\r\nÉté, J̌ é İ 12", "the " * 400, "x" * 5000,
       "Before <|ENDOFTEXT|> After<|EndOfText|>"]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Made-up texts: random words, copies with a few words changed, and odd ones; ids are not in order."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeginorstué", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 120, 300]))) + "." for _ in range(60)]
    for text in texts[:15]:
        own = text.split()
        for _ in range(4):
            own = list(own)
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    texts += texts[:10] + ODD
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns named like results."""
    rows = [(i, text, "en" if i % 2 else None, "a", -1, "x") for i, text in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int, key string") \
        .repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
