"""Helpers for measuring shuffle size and generating incompressible test payloads."""

import random
from contextlib import suppress
from pathlib import Path


def incompressible_text(seed, n_chars):
    """Generate random hex text that shuffle compression does not shrink."""
    return random.Random(seed).randbytes(n_chars // 2).hex()


def measure_shuffle_bytes(spark, action):
    """Call ``action`` and return the total size in bytes of the shuffle files it leaves. Local mode only."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
