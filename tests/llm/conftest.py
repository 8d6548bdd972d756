import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hash string, content string"


def words(seed: int, n: int) -> list[str]:
    """Invented words for the tests."""
    r = random.Random(seed)
    return ["".join(r.choices("abcdeéß", k=r.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, empty, null, odd white space, one very long."""
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    far = [*base[:20], *words(2, 40)]
    shared = "A line that all share "
    return [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), "", None, " \t\n", "One", "one",
            "Three short words", "a  b\n\n c\r\n", "<|endoftext|> don't!", "naïve space  x", "\x00", "!!! ### $$$ |",
            *[f"{shared}\n{' '.join(words(k, 12))}\n{shared.lower()}" for k in range(10, 22)],
            "again and again and again " * 40, "\n".join(" ".join(words(k, 9)) for k in range(100, 900))]


@pytest.fixture(scope="session")
def documents(spark):
    """The odd texts with some null columns, one repeated row and columns named like the operators' own."""
    rows = [(i + 1, t, None if i % 3 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "x", "y")
            for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[2]], DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
