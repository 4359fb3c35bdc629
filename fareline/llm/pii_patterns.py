"""Regex patterns for PII that is always reported and for candidates that need classification.

Each pattern has a ``trigger``, a simpler regex that Arrow runs as a vectorized prefilter. Python
then scans only the few texts that pass. All patterns run in time linear in the text length.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Match(NamedTuple):
    """A span of ``text`` and its row index. Offsets are in code points; ``end`` is exclusive."""

    row: int
    kind: str
    start: int
    end: int
    text: str


class Pattern(NamedTuple):
    """A regex whose first capture group is the span. Matches without that group are skipped."""

    kind: str
    trigger: str
    expression: str
    accepts: Callable[[str], bool] = bool


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in a string as integers."""
    return [int(char) for char in value if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


_MAILBOX = r"[A-Za-z0-9._%+-]++"
CERTAIN_PATTERNS = (
    Pattern(
        "email", "@", rf"({_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|{_MAILBOX}"
    ),
    Pattern(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"([0-9]++(?:\.[0-9]++){3})|[0-9]++", _is_ip
    ),
    Pattern("card", r"([0-9][ -]?){13}", r"([0-9](?:[ -]?[0-9])++)", _is_card),
    Pattern("phone", r"\+[0-9]", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
)

_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Mme|Sra?)\.?"


def _with_number_boundaries(pattern: str) -> str:
    return rf"(?<![\w+]|[0-9][./-])({pattern})(?!\w|[./-][0-9])"


CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?i)[(\[]at[)\]]",
        r"(?i)\b([\w.]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)\w{1,63}){1,4})",
    ),
    Pattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ),
    Pattern(
        "date_of_birth",
        r"[0-9]{4}",
        _with_number_boundaries(
            r"[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9]"
        ),
    ),
    Pattern(
        "id_number",
        r"[0-9]{4}",
        _with_number_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,19}"),
    ),
    Pattern(
        "phone",
        r"[0-9][ /.-][0-9]",
        _with_number_boundaries(
            r"\(?[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ /.-]?[0-9]){7,11}"
        ),
    ),
    Pattern(
        "secret",
        r"[0-9][A-Za-z_-]|[A-Za-z_-][0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])([A-Za-z0-9_-]{20,}+)",
    ),
    Pattern(
        "address", r"[0-9] \p{Lu}", rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}})\b"
    ),
    Pattern(
        "name",
        rf"\b{_TITLE} \p{{Lu}}",
        rf"\b{_TITLE} ({_CAPITALISED}(?: {_CAPITALISED})?)\b",
    ),
    Pattern(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"\b(?=(({_CAPITALISED}) (?!\2\b){_CAPITALISED})\b)",
    ),
)


def find_matches(texts: pa.Array, patterns: tuple[Pattern, ...]) -> Iterator[Match]:
    """Yield validated matches, ordered by pattern, row and start offset."""
    for kind, prefilter, expression, is_valid in patterns:
        compiled = regex.compile(expression)
        rows = np.flatnonzero(pc.match_substring_regex(texts, prefilter))
        for row, text in zip(rows.tolist(), texts.take(rows).to_pylist(), strict=True):
            for match in compiled.finditer(text):
                if match[1] and is_valid(match[1]):
                    yield Match(row, kind, *match.span(1), text)
