"""Tokenizer vocabulary files (JSON) and their way of writing bytes as printable characters."""

from __future__ import annotations

import json
import os
from functools import lru_cache


def default_path(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=None)
def byte_letters() -> str:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


def load(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)
