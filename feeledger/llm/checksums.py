"""Validate the checksums embedded in credentials and account numbers."""

from __future__ import annotations

import zlib
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Bech32 alphabet and checksum generator coefficients (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_ending(token: str) -> bool:
    """Return whether a ``prefix_body`` token ends in the six-digit base62 CRC-32 of its body."""
    body = token.partition("_")[2][:-6]
    checksum = token[-6:]
    expected_crc = reduce(
        lambda acc, digit: 62 * acc + _BASE62.index(digit), checksum, 0
    )
    return expected_crc == zlib.crc32(body.encode())


def passes_luhn(number: str) -> bool:
    """Return whether a card number passes the Luhn check, ignoring separators."""
    reversed_digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 check, ignoring spaces."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def passes_bech32(key: str) -> bool:
    """Return whether a Bech32 string has a valid checksum over its prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    if not set(data) <= set(_BECH32):
        return False
    prefix_bytes, remainder = prefix.encode(), 1
    expanded = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    for value in [*expanded, *map(_BECH32.index, data)]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1
