"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_tokenizer(file: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()
