"""Checksum validation for card numbers, bank account numbers and access tokens."""

import hashlib
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 checksum generator constants, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def passes_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62 CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def passes_base58_check(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four of the payload's double SHA-256."""
    number = _number(token, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def passes_bech32(token: str) -> bool:
    """Return whether the last six characters are the Bech32 checksum of the prefix and data."""
    prefix, _, data = token.lower().rpartition("1")
    codes = prefix.encode()
    checksum = 1
    for value in (
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, data),
    ):
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            checksum ^= generator * (high_bits >> bit & 1)
    return checksum == 1


def _number(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(text))
    )
