"""Regex-based PII detection and validation for email addresses, IP addresses, card numbers and phone numbers."""

import re
from random import Random

from tracelake.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")
# The email pattern also consumes runs without a domain, and the IP pattern only matches at the start of a digit run.
# Both find the same matches as the naive patterns, but in linear time.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i)(?:token|secret|password|key) ?[=:] ?["']?([a-z0-9_+/-]{16,})"""
)


def find_pattern_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Return the valid leftmost matches of each kind, sorted by start and then kind. Different kinds may overlap.

    IP address octets must be at most 255, and phone numbers must have 9 to 15 digits. Card numbers must have 12 to 19
    digits and, unless `check_digit` is False, pass the Luhn check.
    """
    spans = (
        [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = (
                match
                for match in pattern.finditer(text)
                if _is_valid_match(kind, match[0], check_digit)
            )
            spans += [Span(kind, *match.span()) for match in matches]
    return sorted(spans, key=lambda span: span.start)


def find_training_spans(text: str) -> list[Span]:
    """Return spans for tagger training: pattern matches without the Luhn check, plus values of secret assignments."""
    secrets = [
        Span("secret", *match.span(1))
        for match in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
    ]
    return sorted(
        find_pattern_spans(text, check_digit=False) + secrets,
        key=lambda span: span.start,
    )


def is_plausible(kind: str, value: str) -> bool:
    """Validate a tagged card number or IP address, as the tagger cannot learn these checks. Other kinds always pass."""
    return kind not in ("card", "ip") or _is_valid_match(kind, value, check_digit=True)


def generate_format_variant(kind: str, value: str, rng: Random) -> str:
    """Return the value in another common format, often one that the patterns miss."""
    if kind == "email":
        return value.replace("@", rng.choice(["(at)", "[at]", " [at] "]))
    if kind == "phone":
        groups = re.findall("[0-9]+", value)
        national_number = value.partition(" ")[2] if len(groups) > 3 else ""
        return rng.choice(
            [national_number or value, rng.choice("-.").join(groups[-3:])]
        )
    if kind == "card":
        return rng.choice(" -.").join(re.findall("[0-9]{1,4}", value))
    return value


def _is_valid_match(kind: str, value: str, check_digit: bool) -> bool:
    if kind == "ip":
        octets = re.findall("[0-9]+", value)
        return len(octets) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
        )
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and (not check_digit or _luhn_sum(digits) % 10 == 0)


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
