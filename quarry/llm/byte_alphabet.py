"""The printable alphabet in which byte-level vocabularies write their tokens."""

from __future__ import annotations

import os


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_symbol() -> dict[str, int]:
    """Byte that each symbol stands for: printable Latin-1 characters stand for themselves,
    the other bytes, in order, for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: dict) -> dict[int, bytes]:
    """The bytes of every token id of a byte-level tokenizer read from JSON, added tokens included."""
    table = byte_of_symbol()
    tokens = {i: bytes(table[c] for c in token) for token, i in tokenizer["model"]["vocab"].items()}
    return tokens | {t["id"]: t["content"].encode() for t in tokenizer.get("added_tokens", [])}
