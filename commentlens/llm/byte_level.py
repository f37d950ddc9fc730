"""The printable characters that byte-level vocabularies use for the 256 byte values."""

from __future__ import annotations


def byte_symbols() -> list[str]:
    """One character per byte: itself if it is visible in Latin-1, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]
