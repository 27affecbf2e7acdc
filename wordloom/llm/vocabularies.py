"""Files of trained tokenizers: where they lie and how tasks get them."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession


def share_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The bytes of a tokenizer file (1 to 2 MB) for every task.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. Only the
    driver needs to see it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes):
    """The tokenizer of a ``.json`` file; one for each Python worker, using one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
