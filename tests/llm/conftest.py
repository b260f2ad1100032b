"""Small made-up corpus for the operators' tests, odd rows included."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="session")
def corpus():
    """Rows with copies, near copies, a shared passage, and null, empty, blank and long texts."""
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(pool, k=n))

    passage = prose(20)
    texts = [prose(rng.randint(1, 60)) for _ in range(30)]
    texts += [f"{prose(9)} {passage} {prose(4)}" for _ in range(4)]
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[4] + "  \n \n x", texts[30] + " more", texts[30]]
    texts += [None, "", " \t\n", "it's  the\n\n end\0 'll <|endoftext|> 😀", prose(9000), "12 34"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
