"""License classification and SPDX expression evaluation."""

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# License families by category. A license id is assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    LicenseCategory.PUBLIC_DOMAIN: ("cc0", "unlicense", "0bsd"),
    LicenseCategory.PERMISSIVE: ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    LicenseCategory.WEAK_COPYLEFT: ("lgpl", "mpl", "epl"),
    LicenseCategory.COPYLEFT: ("gpl", "agpl", "gfdl", "cc-by-sa"),
    LicenseCategory.RESTRICTED: ("cc-by-nc", "cc-by-nd", "proprietary"),
}
# Exceptions that let other code link to a copyleft work.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall",
)

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_FAMILIES.items()
    for family in families
}
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?)")


class LicenseGrant(NamedTuple):
    """The licenses in an expression and the least restrictive category that satisfies it."""

    labels: list[str]
    terms: LicenseCategory


def normalize_license_id(identifier: str) -> str:
    """Normalize a lowercase license identifier, e.g. "gpl-3.0-or-later" to "gpl-3"."""
    license_id = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier, count=1)
    return (
        re.sub(r"-[0-9.]+$", "", license_id)
        if license_id.startswith("cc")
        else license_id
    )


def get_license_category(license_id: str) -> LicenseCategory:
    """Return the category of a normalized license id, or `UNKNOWN` if no family matches."""
    families = [
        family
        for family in _CATEGORY_BY_FAMILY
        if f"{license_id}-".startswith(f"{family}-")
    ]
    return (
        _CATEGORY_BY_FAMILY[max(families, key=len)]
        if families
        else LicenseCategory.UNKNOWN
    )


def tokenize_expression(lower_text: bytes, start: int, end: int) -> Iterator[str]:
    """Yield identifiers, operators and parentheses up to the first invalid token or line break."""
    while match := _TOKEN_PATTERN.match(lower_text, start, end):
        yield match[1].decode()
        start = match.end()


def evaluate_expression(tokens: Iterable[str]) -> LicenseGrant:
    """Evaluate an SPDX expression with the shunting-yard algorithm, ignoring trailing text.

    Precedence from highest to lowest is WITH, AND, OR. OR takes the less restrictive category and
    AND the more restrictive one. A malformed expression raises `ValueError`.
    """
    operands: list[LicenseGrant] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE[operators[-1]] >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(_combine(operators.pop(), left, right))

    needs_operand = True
    for token in tokens:
        if needs_operand and token == "(":
            operators.append(token)
        elif needs_operand and token not in (*_PRECEDENCE, ")"):
            operands.append(
                LicenseGrant(
                    [normalize_license_id(token)],
                    get_license_category(normalize_license_id(token)),
                )
            )
            needs_operand = False
        elif not needs_operand and _PRECEDENCE.get(token):
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            needs_operand = True
        elif not needs_operand and token == ")" and "(" in operators:
            apply_operators(1)
            operators.pop()
        else:
            break
    if needs_operand or "(" in operators:
        raise ValueError("the licence expression is incomplete")
    apply_operators(1)
    return operands[0]


def _combine(operator: str, left: LicenseGrant, right: LicenseGrant) -> LicenseGrant:
    if operator != "with":
        left.labels.extend(right.labels)
        return LicenseGrant(
            left.labels, (min if operator == "or" else max)(left.terms, right.terms)
        )
    if len(left.labels) > 1 or len(right.labels) > 1:
        raise ValueError("WITH joins one licence and one exception")
    has_linking_exception = left.terms == LicenseCategory.COPYLEFT and right.labels[
        0
    ].startswith(LINKING_EXCEPTIONS)
    return LicenseGrant(
        left.labels,
        LicenseCategory.WEAK_COPYLEFT if has_linking_exception else left.terms,
    )
