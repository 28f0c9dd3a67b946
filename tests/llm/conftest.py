import pytest

WORDS = "river stone quiet market lantern window thunder copper meadow harbour violet engine pepper saddle".split()


def sentence(seed: int, n: int) -> str:
    """Made-up text: n words that follow from the seed."""
    x, found = seed * 2654435761 % 2**32, []
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        found.append(WORDS[(x >> 16) % len(WORDS)] + str((x >> 8) % 7))
    return " ".join(found)


SCHEMA = "doc_id long, text string, lang string, source string, score double, size string, row int, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """Odd documents, with columns named like those that operators add."""
    base = sentence(1, 80)
    texts = [
        base, base, base.replace("river", "RIVER"), base + " one more", "x " + base, sentence(2, 80), None, "", " \t\n", "short text",
        "short  TEXT", "é ß ñ", "one\nline\n\nagain\nline", sentence(3, 9000), "a b c d e f " * 30, sentence(4, 80) + "\n" + base,
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b", "c"][i % 4], 0.5, "big", 7, "none") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id " + base, "en", "a", 0.5, "big", 7, "none"), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
