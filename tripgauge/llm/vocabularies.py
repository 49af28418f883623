"""Helpers for locating and reading tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the file's path in ``folder``, defaulting to the local ``TOKENIZER_DIR`` directory."""
    if folder is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        folder = f"file:{Path(os.environ[TOKENIZER_DIR_ENV_VAR]).absolute()}"
    return f"{folder}/{file_name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a single file as bytes from any file system that Spark supports."""
    return bytes(
        spark.read.format("binaryFile").load(path).select("content").first()[0]
    )
