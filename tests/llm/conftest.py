"""Small documents that the tests build: odd rows and groups of similar texts."""

from __future__ import annotations

import pytest
from made_up import words


# Texts made up for the tests.
ODD = [None, "", " \n\t", "!", "a", "A a", "word " * 30_000, "x" * 50_000, "\0 \x85 　 漢字 é J̌", "\n\n\nend"]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts, repeated rows, rows without id, and texts with more and more words replaced."""
    rows = [(i, text) for i, text in enumerate(ODD)] + [(4, "a"), (None, "a"), (None, None)]
    for group in range(6):
        base = words(group, 120)
        for copy in range(8):
            text = list(base)
            for at in range(copy):
                text[(at * 29 + group) % 120] = f"changed{group}{copy}{at}"
            rows.append((100 + group * 10 + copy, " ".join(text)))
    rows += [(200 + i, " ".join(words(50 + i, 60))) for i in range(10)]
    schema = "doc_id long, text string, item string, keys int, lang string, n_chars long"
    return spark.createDataFrame([(*row, "clashing", 1, None, 0) for row in rows], schema)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
