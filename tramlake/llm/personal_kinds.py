"""PII kind definitions: candidate patterns, validators and labeling rules.

Repeated groups are possessive, and matches start only at the beginning of a run of matching
characters. This finds the same spans as the plain patterns, in linear time and without deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Adam Alex Alice Ana Andrew Anna Anne Anthony Antonio Barbara Ben Bob Camille Carlos Carmen "
    "Charles Chris Claire Daniel David Diego Elena Elizabeth Emily Emma Eva Felix Francisco Frank "
    "George Hannah Hans Helen Henry Isabel Jack Jacques James Jane Javier Jean Jennifer Jessica "
    "John Jorge José Joseph Juan Julia Julie Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucas "
    "Lucía Luis Lukas Manuel Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel "
    "Nancy Nicolas Oliver Olivia Pablo Patricia Paul Pedro Peter Petra Pierre Richard Robert "
    "Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula William Wolfgang"
).split()
# Words indicating that a capitalised phrase names an object, location or organisation, not a person.
NON_PERSON_WORDS = (
    "Act Airport Association Avenue Bank City College Company Corporation County Foundation Group "
    "Hotel Inc Institute Lake Licence License Ltd Museum Park Press River Road School Street "
    "University Version"
).split()
# Context words indicating that the following value is a non-personal identifier.
NON_PII_CUES = (
    "build checksum commit digest hash invoice isbn order release revision section serial sha1 "
    "sha256 sku tracking version"
).split()

_NEVER_MATCH = "(?!)"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|reach|write"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    reversed_digits = reverse(split(_extract_digits(value), "")).cast("array<int>")
    weighted_digits = transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    luhn_terms = transform(
        weighted_digits, lambda term: when(term > 9, term - 9).otherwise(term)
    )
    checksum = aggregate(luhn_terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_bank_account(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    char_values = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
    )

    def update_mod97(acc: Column, char_value: Column) -> Column:
        return (acc * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    return aggregate(char_values, lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the ``needs`` prefilter. ``check`` validates
    a candidate's structure. ``typical``, ``known`` and ``harmless`` are matched against the candidate,
    and ``cues`` against the preceding words. If ``certain`` is set, a candidate is reported unless
    it fails ``check``.
    """

    name: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    typical: str = _NEVER_MATCH
    known: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    certain: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        needs="@",
        typical=r"\.[A-Za-z]{2,}$",
        known=r"(?i)\.(com|de|edu|es|fr|gov|io|net|org|uk)$",
        harmless=r"(?i)^(admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "address|client|from|host|ip|server",
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        typical=r"[0-9]{2}\.[0-9]{2}",
        harmless=r"^(0|10|127|169\.254|192\.168|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){12,}+",
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        check=_is_card_number,
        typical=r"^[0-9]{4}([ -]?[0-9]{4}){3}$",
        known=r"^(4|5[1-5]|3[47]|6011)[0-9 -]{12}",
        harmless="^[0 -]+$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        typical=r"^\+[0-9]{1,3}[ .(-]",
        known=r"^\+(1|33|34|39|44|49|52|55|61|81|86|91)",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.)-].)(?<![0-9)] .)[0-9]{1,4}\)?[ ./-](?:[0-9]{2,4}[ .-]){1,3}[0-9]{2,4}"
        r"(?![ .-]?[0-9])",
        _PHONE_CUES,
        typical=r"^(\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9]([ .][0-9]{2}){4}$",
        harmless=r"^.{1,11}$|^[0-9]{1,3}(\.[0-9]{1,3}){3}$|^[0-9]{4}([ -][0-9]{4}){3}",
    ),
    PiiKind(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _MAIL_CUES,
        needs=r"[\[(]at",
        typical=r"[\[(]dot[\])]",
        known=r"\b(com|de|edu|es|fr|gov|io|net|org|uk)$",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "social security|ssn|taxpayer",
        check=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "account|bank|compte|cuenta|iban|konto",
        check=_is_bank_account,
        known="^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{20,}+",
        "api_?key|authorization|bearer|key|passwd|password|secret|token",
        typical=r"^([0-9a-fA-F]{32,64}|[A-Z0-9]{20})$",
        known="^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
        harmless=r"^/|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-|[a-z]{3}[/-][a-z]{3,}[/-]",
    ),
    PiiKind(
        "address",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){1,3} "
        r"(?:Avenue|Ave|Boulevard|Drive|Lane|Road|Street|St)\b",
        "address|at|deliver|lives?|ship",
        known="(Avenue|Boulevard|Lane|Road|Street)$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?:\p{Ll}++ (?!(?:Dr|Mr|Mrs|Ms)\.)\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})"
        r"|(?<=\b(?:Dr|Mr|Mrs|Ms)\. .)\p{Ll}++)",
        "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|señor|señora|signed",
        needs="",
        known=rf"^({'|'.join(GIVEN_NAMES)}) ",
        harmless=rf"\b({'|'.join(NON_PERSON_WORDS)})\b",
    ),
)
