"""Rule-based detection of email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from wakeline.llm.text_spans import bind_once, locate_matches


class IdentifierRule(NamedTuple):
    """A regex `pattern` for one identifier type and an `is_valid` check for its matches.

    `telltale` is a substring that every match contains, used as a prefilter.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    telltale: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        scaled = digit.cast("int") * (1 + index_from_right % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    "ip": IdentifierRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address, "."
    ),
    "card": IdentifierRule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": IdentifierRule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, "+"),
}


def find_rule_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of every valid match, in `RULES` order and then by start.

    Each rule is applied independently. Invalid matches are dropped without retrying shorter substrings.
    """

    def find_spans(kind: str, rule: IdentifierRule) -> Column:
        candidate_text = when(text.contains(rule.telltale), text).otherwise("")
        valid_matches = F.filter(
            locate_matches(candidate_text, rule.pattern),
            lambda match: rule.is_valid(match.value),
        )
        return transform(
            valid_matches,
            lambda match: struct(
                lit(kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
            ),
        )

    return concat(*(find_spans(kind, rule) for kind, rule in RULES.items()))
