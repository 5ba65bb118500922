import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    """Made-up words for tests."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(words)]
    return [rng.choice(vocabulary) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return build
