"""Checksum validation for credentials and account numbers."""

import hashlib
import string
import zlib
from functools import reduce

# Alphabet of each encoding, in ascending order of digit value.
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 generator coefficients, as specified in BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether a ``prefix_body`` token ends in the 6-digit base62 CRC-32 of its payload."""
    body = token.partition("_")[2]
    return _number(body[-6:], BASE62_ALPHABET) == zlib.crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _number(key, BASE58_ALPHABET)
    leading_zeros = len(key) - len(key.lstrip(BASE58_ALPHABET[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Check whether the last six characters are the Bech32 checksum of the prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    expanded_prefix = (
        [ord(c) >> 5 for c in prefix] + [0] + [ord(c) & 31 for c in prefix]
    )
    checksum = 1
    for value in expanded_prefix + [BECH32_ALPHABET.index(c) for c in data]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def passes_luhn(number: str) -> bool:
    """Validate a payment card number with the Luhn algorithm, ignoring separators."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
