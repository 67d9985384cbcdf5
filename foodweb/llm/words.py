"""Words of texts as bytes: runs of a-z, 0-9 and characters outside ASCII, where A-Z count as a-z."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold(byte: int) -> int:
    if ord("A") <= byte <= ord("Z"):
        return byte + 32
    return byte if byte > 127 or chr(byte).isalnum() else ord(" ")


_FOLDED = bytes(map(_fold, range(256)))


def text_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a text column, which Python then needn't decode."""
    return F.col(text).cast("binary")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; a null text has none."""
    return text.translate(_FOLDED).split() if text else []
