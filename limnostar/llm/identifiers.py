"""Patterns, validation and format-preserving pseudonymization for each kind of PII.

Each handler takes the matched text and returns a valid value of the same kind and format, or
None if the match fails validation. Separators are excluded from the permutation, so a value maps
to the same pseudonym regardless of punctuation.
"""

import re
from collections.abc import Callable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from limnostar.llm.feistel import FeistelCipher

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Octet values with one, two and three digits, respectively.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# Country calling codes have three digits, except for the one- and two-digit codes listed here.
_CALLING_CODE = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})|"
)


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _replace_digits(template: str, number: str) -> str:
    replacements = iter(number)
    return re.sub(r"\d", lambda _: next(replacements), template)


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(
        map(str, cipher.permute_digits([*map(int, number)], [10] * len(number), tweak))
    )


def _luhn_check_digit(payload: str) -> str:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymize_card(text: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = _permute_digits(number[:-1], cipher, "card")
    return _replace_digits(text, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number) * 100 % 97:02d}"


def _pseudonymize_iban(text: str, cipher: FeistelCipher) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban/{country}")
    )
    return country + _iban_check_digits(country, account) + account


def _is_valid_ssn(ssn: str) -> bool:
    area, group, serial = ssn[:3], ssn[3:5], ssn[5:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _pseudonymize_ssn(text: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(text)
    if not _is_valid_ssn(number):
        return None
    while True:
        number = _permute_digits(number, cipher, "ssn")
        if _is_valid_ssn(number):
            return _replace_digits(text, number)


def _pseudonymize_phone(text: str, cipher: FeistelCipher) -> str:
    calling_code = _CALLING_CODE.match(text)[0]
    national = text[len(calling_code) :]
    return calling_code + _replace_digits(
        national, _permute_digits(_extract_digits(national), cipher, "phone")
    )


def _pseudonymize_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    parts = text.split(".")
    ranges = [_OCTET_RANGES[len(part) - 1] for part in parts]
    if any(int(part) not in octets for part, octets in zip(parts, ranges)):
        return None
    indices = [octets.index(int(part)) for part, octets in zip(parts, ranges)]
    indices = cipher.permute_digits(indices, [*map(len, ranges)], "ipv4")
    return ".".join(str(octets[index]) for index, octets in zip(indices, ranges))


def _pseudonymize_date(text: str, cipher: FeistelCipher) -> str | None:
    parts = re.findall(r"\w+", text)
    numbers = [
        int(part) if part.isdigit() else _MONTHS.index(part) + 1 for part in parts
    ]
    if not parts[0].isdigit() or ("/" in text and len(parts[0]) < 4):
        fields = ("month", "day", "year")
    else:
        fields = (
            ("year", "month", "day") if len(parts[0]) == 4 else ("day", "month", "year")
        )
    if fields[0] != "year" and numbers[fields.index("month")] > 12:
        fields = (fields[1], fields[0], "year")
    try:
        day_index = _DATE_ORDINALS.index(date(**dict(zip(fields, numbers))).toordinal())
    except ValueError:
        return None

    new_date = date.fromordinal(
        _DATE_ORDINALS[cipher.permute(day_index, len(_DATE_ORDINALS), "date")]
    )
    is_numeric = all(part.isdigit() and len(part) > 1 for part in parts)
    width = 2 if is_numeric or any(part.startswith("0") for part in parts) else 1
    replacements = (
        (
            f"{getattr(new_date, field):0{width}d}"
            if part.isdigit()
            else _MONTHS[new_date.month - 1]
        )
        for part, field in zip(parts, fields)
    )
    return re.sub(r"\w+", lambda _: next(replacements), text)


def _pseudonymize_email(text: str, cipher: FeistelCipher) -> str:
    local_part, _, domain = text.partition("@")
    chars = [char for char in local_part if char.isalnum()]
    alphabets = [
        (
            digits
            if char.isdigit()
            else ascii_lowercase if char.islower() else ascii_uppercase
        )
        for char in chars
    ]
    indices = [alphabet.index(char) for char, alphabet in zip(chars, alphabets)]
    indices = cipher.permute_digits(
        indices, [*map(len, alphabets)], f"email/{domain.lower()}"
    )
    replacements = (alphabet[index] for index, alphabet in zip(indices, alphabets))
    return (
        re.sub(r"[A-Za-z0-9]", lambda _: next(replacements), local_part) + "@" + domain
    )


# Order matters: if two patterns match at the same position, the first takes precedence.
IDENTIFIER_KINDS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){1,6}(?: ?\d{1,3})?",
        _pseudonymize_iban,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": (
        r"\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4}"
        rf"|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?,? \d{{4}}",
        _pseudonymize_date,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
}
