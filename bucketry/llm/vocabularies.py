"""Public tokenizer files, read once and sent to the tasks."""

from __future__ import annotations

import os

from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession


def vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The text of a vocabulary file, broadcast; its size doesn't depend on the data.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. Only
    Spark's driver needs the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
