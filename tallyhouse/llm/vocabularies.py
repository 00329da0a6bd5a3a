"""Locate and load the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the file's bytes (about 1 MB) so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-id map. Each line holds a Base64 token and its rank."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
