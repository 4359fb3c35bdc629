"""Heuristic labeling functions that vote on whether a candidate span is PII.

Each returns +1 (PII), -1 (not PII) or 0 (abstain). They can be noisy, as their weights are learned.
To extend the detector, add a function to ``LABELERS``.
"""

import re
from typing import NamedTuple
from zlib import crc32

from fareline.llm.pii_patterns import Match, extract_digits, passes_luhn
from fareline.llm.weak_supervision import FEATURE_BUCKETS

NUM_FEATURES = 5

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names, family names and street types in English, German, French and Spanish.
_GIVEN_NAMES = _word_set(
    "alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena "
    "elizabeth emily emma françois hans isabel james jane javier jean jennifer john josé joseph "
    "juan julia jürgen karen klaus laura linda lucas luis manuel maria maría marie mary michael "
    "michel monika nathalie patricia paul pedro peter pierre richard robert sabine sarah sophie "
    "stefan susan thomas ursula william wolfgang"
)
_FAMILY_NAMES = _word_set(
    "anderson becker bernard brown chen clark davis díaz dubois dupont durand fernández fischer "
    "garcia garcía gómez gonzález hernández hoffmann jackson johnson jones kim kumar lee lefebvre "
    "leroy lopez lópez martin martínez meyer miller moore moreau müller nguyen patel pérez "
    "rodríguez sánchez schmidt schneider schulz singh smith taylor thompson wagner wang weber "
    "williams wilson"
)
_STREET_WORDS = _word_set(
    "ave avenida avenue blvd boulevard calle chemin court drive lane place rd road rue st street "
    "straße way weg"
)
# Words indicating that a capitalised phrase is a location, an organisation or a sentence start.
_NON_PERSON_WORDS = _word_set(
    "bank city college company dear general hello hotel inc institute international license ltd "
    "museum national new north park public saint san school south the this united university"
)
# Context keywords that precede each kind of PII, and those that precede non-PII numbers.
_PII_CUES = {
    "address": _word_set(
        "address adresse dirección habite live lives living resides vive wohnt"
    ),
    "date_of_birth": _word_set(
        "birth birthday born dob geboren nacida nacido naissance né née"
    ),
    "email": _word_set("contact correo courriel email mail write"),
    "iban": _word_set("account compte cuenta iban konto"),
    "id_number": _word_set(
        "account ausweis card dni licence passeport passport security ssn"
    ),
    "name": _word_set(
        "dear dr frau herr herrn mme mr mrs ms name prof regards signed sr sra"
    ),
    "phone": _word_set("call cell fax mobile phone tel telefon teléfono téléphone"),
    "secret": _word_set(
        "apikey authorization bearer credential key passwd password secret token"
    ),
}
_NON_PII_CUES = _word_set(
    "build checksum commit digest doi hash invoice isbn md order published released revision sha "
    "sku tracking updated uuid version"
)
_UNITS = _word_set(
    "bytes dollars eur euros items kg km miles people rows times units usd views"
)

# High-precision formats, such as social security numbers, phone numbers and access keys.
_DISTINCTIVE_FORMATS = {
    "email": re.compile(".+"),
    "id_number": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "phone": re.compile(r"(\(\d{3}\) ?|\d{3}[.-])[2-9]\d\d[ .-]\d{4}|0\d([ .]\d\d){4}"),
    "secret": re.compile(r"(AKIA|AIza|gh[pous]_|[sp]k[_-]|xox[abp]-|eyJ).+"),
}
_LETTERS = re.compile(r"[^\W\d_]+")
_ASSIGNMENT = re.compile(r"""[=:] ?["']?$""")
_RUNS = re.compile(r"(\d+)|[^\W\d]+")


class Candidate(NamedTuple):
    """A candidate span, its left context, and the lowercased words before, in and after it."""

    kind: str
    value: str
    lead: str
    before: list[str]
    words: list[str]
    after: list[str]

    @classmethod
    def of(cls, match: Match) -> "Candidate":
        """Build a candidate from a match and its surrounding context."""
        _, kind, start, end, text = match
        value = text[start:end]
        left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        parts = left_context, value, text[end : end + _CONTEXT_CHARACTERS]
        before, words, after = (_LETTERS.findall(part.lower()) for part in parts)
        return cls(
            kind, value, left_context, before[-_CONTEXT_WORDS:], words, after[:1]
        )

    def votes(self) -> list[int]:
        """Return each labeling function's vote."""
        return [int(labeler(self)) for labeler in LABELERS]

    def features(self) -> list[int]:
        """Return hashed features: kind alone and crossed with shape, length and adjacent words."""
        shape = _RUNS.sub(lambda run: "9" if run[1] else "a", self.value[:24])[:8]
        values = "", shape, len(self.value).bit_length(), self.before[-1:], self.after
        feature_keys = (
            f"{self.kind} {index} {value}" for index, value in enumerate(values)
        )
        return [crc32(key.encode()) % FEATURE_BUCKETS for key in feature_keys]


def telltale_form(span: Candidate) -> int:
    """Regex: vote +1 if the span matches a distinctive format for its kind."""
    pattern = _DISTINCTIVE_FORMATS.get(span.kind)
    return bool(pattern and pattern.fullmatch(span.value))


def check_digits(span: Candidate) -> int:
    """Checksum: vote +1 for a valid IBAN, -1 for an invalid IBAN or card-like number."""
    if span.kind == "iban":
        rotated = (span.value[4:] + span.value[:4]).replace(" ", "")
        return (
            1 if int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1 else -1
        )
    digits = extract_digits(span.value) if span.kind == "id_number" else []
    return -(len(digits) >= 13 and not passes_luhn(digits))


def placeholder(span: Candidate) -> int:
    """Format: vote -1 if the span looks redacted (at most two distinct alphanumeric characters)."""
    return -(len(set(filter(str.isalnum, span.value))) <= 2)


def given_name(span: Candidate) -> int:
    """Gazetteer: vote +1 if a name starts with a known given name."""
    return span.kind == "name" and not _GIVEN_NAMES.isdisjoint(span.words[:1])


def family_name(span: Candidate) -> int:
    """Gazetteer: vote +1 if a name ends with a known family name."""
    return span.kind == "name" and not _FAMILY_NAMES.isdisjoint(span.words[-1:])


def street_word(span: Candidate) -> int:
    """Gazetteer: vote +1 for an address with a street type, -1 without; -1 for a name with one."""
    has_street_type = not _STREET_WORDS.isdisjoint(span.words)
    return {"address": 1 if has_street_type else -1, "name": -has_street_type}.get(
        span.kind, 0
    )


def impersonal_word(span: Candidate) -> int:
    """Gazetteer: vote -1 if a name contains a known non-person word."""
    return -(span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(span.words))


def personal_cue(span: Candidate) -> int:
    """Context: vote +1 if the span is preceded by a keyword for its kind."""
    context_words = span.before[-2:] if span.kind == "name" else span.before
    return not _PII_CUES[span.kind].isdisjoint(context_words)


def public_cue(span: Candidate) -> int:
    """Context: vote -1 if a non-name span follows a non-PII keyword or precedes a unit."""
    has_non_pii_cue = not _NON_PII_CUES.isdisjoint(span.before[-2:])
    return -(
        span.kind != "name" and (has_non_pii_cue or not _UNITS.isdisjoint(span.after))
    )


def assigned_value(span: Candidate) -> int:
    """Context: vote +1 if a secret is the value in a key-value assignment."""
    return span.kind == "secret" and bool(_ASSIGNMENT.search(span.lead))


LABELERS = (
    telltale_form,
    check_digits,
    placeholder,
    given_name,
    family_name,
    street_word,
    impersonal_word,
    personal_cue,
    public_cue,
    assigned_value,
)
