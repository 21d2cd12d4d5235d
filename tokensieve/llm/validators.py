"""Checksum and range validators that filter false positives out of identifier matches."""

import ipaddress


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(candidate: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod 97-10 checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the remainder must be 1.
    """
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(candidate: str) -> bool:
    """Validate the check digit of a US (ABA) bank routing number."""
    digits = _extract_digits(candidate)
    return (
        any(digits)
        and (3 * sum(digits[0::3]) + 7 * sum(digits[1::3]) + sum(digits[2::3])) % 10
        == 0
    )


def is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def is_ipv4(candidate: str) -> bool:
    """Check that no octet exceeds 255. Any number of leading zeros is allowed."""
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character.isdigit()]
