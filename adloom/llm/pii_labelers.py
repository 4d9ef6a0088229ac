"""PII candidate patterns and the noisy labeling rules that vote on their matches.

The patterns use possessive quantifiers and start only at the beginning of a run of their characters. This
does not change the matches, but keeps matching linear and avoids stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    forall,
    length,
    lit,
    regexp_replace,
    split,
)

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_id", "credential", "name"]

# Gazetteers: mail providers, access key prefixes, common names, and words typical of non-person entities.
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk_live_ xoxb- xoxp-"
_GIVEN_NAMES = """Ana Andreas Anna Antonio Barbara Carlos Carmen Claire David Elizabeth Emma Hans James Jean
    Jennifer John Jose José Juan Julia Laura Linda Lucia Maria María Marie Mary Michael Michel Patricia Paul
    Peter Pierre Robert Sarah Sophie Susan Thomas Ursula William"""
_SURNAMES = """Becker Bernard Brown Davis Dubois Durand Fernandez Fischer Garcia García Gonzalez Johnson Jones
    Lopez López Martin Martinez Meyer Miller Moreau Müller Rodriguez Sanchez Schmidt Schneider Smith Taylor
    Wagner Weber Williams Wilson"""
_NON_PERSON_WORDS = """Airport Avenue Bank Church City College Company County Foundation Hospital Inc Institute
    License Ltd Museum Park Public River Road School States Street University"""


@dataclass(frozen=True)
class Candidate:
    """A match and its surrounding context, which stops at the same matcher's adjacent matches."""

    match: Column
    before: Column
    after: Column


@dataclass(frozen=True)
class PatternMatcher:
    """Finds the leftmost non-overlapping matches of ``pattern``.

    ``needs`` is a prefilter that skips texts that cannot match; by default a text must contain a digit.
    Matches that pass ``is_plausible`` become candidates, and those that also pass ``is_base`` are always kept.
    """

    kind: str
    pattern: str
    is_plausible: Callable[[Column], Column] = lambda match: lit(True)
    is_base: Callable[[Column], Column] | None = None
    needs: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class LabelingRule:
    """Casts a vote of 1 (PII) or -1 (not PII) for ``labeler`` on candidates of its kind where ``fires`` is true.

    Both outcomes of a check belong to one labeler and share its reliability. If estimated separately, the
    outcome that rarely overlaps with other votes would look unreliable and lose to much weaker evidence.
    """

    labeler: str
    kind: str
    vote: int
    fires: Callable[[Candidate], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""
    return _digit_count_between(13, 19)(match) & call_function(
        "luhn_check", _extract_digits(match)
    )


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches_pattern(pattern: str) -> Callable[[Candidate], Column]:
    return lambda candidate: candidate.match.rlike(pattern)


def _preceded_by(words: str, max_gap: int = 20) -> Callable[[Candidate], Column]:
    """Build a predicate: one of ``words`` ends at most ``max_gap`` characters before the match, on the same line."""
    pattern = rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})[^\n]{{0,{max_gap}}}\z"
    return lambda candidate: candidate.before.rlike(pattern)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

PATTERN_MATCHERS = (
    PatternMatcher(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=lambda match: lit(True),
        needs=lambda text: text.contains("@"),
    ),
    PatternMatcher(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_base=_is_ip_address
    ),
    PatternMatcher(
        "card", r"[0-9](?:[ -]?[0-9])++", _digit_count_between(13, 19), _is_card_number
    ),
    PatternMatcher(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_between(7, 15),
        _digit_count_between(9, 15),
    ),
    PatternMatcher(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        needs=lambda text: text.contains("[at]") | text.contains("(at)"),
    ),
    PatternMatcher(
        "phone",
        r"(?<![\w+.(-])\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?!\w)",
        _digit_count_between(7, 12),
    ),
    PatternMatcher("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    PatternMatcher(
        "credential",
        r"(?<![\w-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|[A-Za-z_-]*+[0-9][\w-]*+)",
        lambda match: (length(match) >= 8) & match.rlike("[A-Za-z]"),
        needs=lambda text: text.contains("AKIA")
        | text.contains("ASIA")
        | text.rlike("[0-9]"),
    ),
    PatternMatcher(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?!(?:r|rs|s|ear|err|rau|adame|onsieur) )\p{{Ll}}++(?: {_NAME_WORD_PATTERN}){{1,2}}+",
        needs=lambda text: lit(True),
    ),
)

LABELING_RULES = (
    LabelingRule(
        "regex: ends in a top-level domain",
        "email",
        1,
        _matches_pattern(r"[. \])][A-Za-z]{2,}$"),
    ),
    LabelingRule(
        "gazetteer: mail provider",
        "email",
        1,
        _matches_pattern(rf"(?i)[@ \])]{_regex_alternation(_MAIL_PROVIDERS)}\d*\b"),
    ),
    LabelingRule(
        "context: mail",
        "email",
        1,
        _preceded_by("contact correo courriel e-mail email mail mailto write"),
    ),
    LabelingRule(
        "regex: octets in range",
        "ip",
        1,
        lambda candidate: _is_ip_address(candidate.match),
    ),
    LabelingRule(
        "regex: octets in range",
        "ip",
        -1,
        lambda candidate: ~_is_ip_address(candidate.match),
    ),
    LabelingRule(
        "gazetteer: reserved network", "ip", -1, _matches_pattern(r"^(?:0|127|255)\.")
    ),
    LabelingRule(
        "context: network", "ip", 1, _preceded_by("address client host ip login server")
    ),
    LabelingRule(
        "context: version", "ip", -1, _preceded_by("build release section v version", 2)
    ),
    LabelingRule(
        "regex: Luhn check",
        "card",
        1,
        lambda candidate: _is_card_number(candidate.match),
    ),
    LabelingRule(
        "regex: Luhn check",
        "card",
        -1,
        lambda candidate: ~_is_card_number(candidate.match),
    ),
    LabelingRule(
        "regex: groups of four",
        "card",
        1,
        _matches_pattern(r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$"),
    ),
    LabelingRule(
        "gazetteer: issuer prefix",
        "card",
        1,
        _matches_pattern("^(?:4|5[1-5]|3[47]|6011)"),
    ),
    LabelingRule(
        "context: pay",
        "card",
        1,
        _preceded_by("amex card carte karte kreditkarte mastercard tarjeta visa"),
    ),
    LabelingRule(
        "context: other number",
        "card",
        -1,
        _preceded_by("ean invoice isbn order serial tracking"),
    ),
    LabelingRule(
        "regex: layout",
        "phone",
        1,
        _matches_pattern(r"^\+|^\(\d{3}\) \d{3}-\d{4}$|^\d{3}([.-])\d{3}\1\d{4}$"),
    ),
    LabelingRule(
        "regex: date or years",
        "phone",
        -1,
        _matches_pattern(r"^(?:19|20)\d\d[ ./-]|^\d\d[./-]\d\d[./-]\d{4}$"),
    ),
    LabelingRule(
        "gazetteer: country code",
        "phone",
        1,
        _matches_pattern(r"^\+(?:1|33|34|44|49|52)"),
    ),
    LabelingRule(
        "context: calling",
        "phone",
        1,
        _preceded_by("call fax mobile phone tel telefon téléphone teléfono"),
    ),
    LabelingRule(
        "context: other number",
        "phone",
        -1,
        _preceded_by("invoice isbn order pages price total"),
    ),
    LabelingRule(
        "regex: issued range",
        "national_id",
        1,
        _matches_pattern(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    LabelingRule(
        "regex: issued range",
        "national_id",
        -1,
        _matches_pattern(r"^(?:000|666|9)|-00-|-0000$"),
    ),
    LabelingRule(
        "context: identity", "national_id", 1, _preceded_by("security ssn taxpayer")
    ),
    LabelingRule(
        "context: other number",
        "national_id",
        -1,
        _preceded_by("invoice item order part"),
    ),
    LabelingRule(
        "regex: random",
        "credential",
        1,
        _matches_pattern(r"^(?=.*[a-z])(?=.*[A-Z])(?=(?:\D*\d){3})[\w-]{24}"),
    ),
    LabelingRule(
        "gazetteer: key prefix",
        "credential",
        1,
        _matches_pattern(rf"^{_regex_alternation(_KEY_PREFIXES)}[\w-]{{12}}"),
    ),
    LabelingRule(
        "context: secret",
        "credential",
        1,
        _preceded_by("api_key apikey passwd password secret token", 5),
    ),
    LabelingRule(
        "context: digest",
        "credential",
        -1,
        _preceded_by("checksum commit hash md5 revision sha1 sha256"),
    ),
    LabelingRule(
        "gazetteer: given name",
        "name",
        1,
        _matches_pattern(rf"^{_regex_alternation(_GIVEN_NAMES)} "),
    ),
    LabelingRule(
        "gazetteer: surname",
        "name",
        1,
        _matches_pattern(rf" {_regex_alternation(_SURNAMES)}$"),
    ),
    LabelingRule(
        "gazetteer: name of a thing",
        "name",
        -1,
        _matches_pattern(rf"(?:^| ){_regex_alternation(_NON_PERSON_WORDS)}(?: |$)"),
    ),
    LabelingRule(
        "regex: word said twice",
        "name",
        -1,
        _matches_pattern(r"(?:^| )(\S+) \1(?: |$)"),
    ),
    LabelingRule(
        "context: title",
        "name",
        1,
        _preceded_by("dear dr frau herr madame monsieur mr mrs ms sra", 2),
    ),
    LabelingRule(
        "context: article", "name", -1, _preceded_by("das der die el la le the", 1)
    ),
)

# Features the final classifier uses in addition to the labeler votes.
SHAPE_FEATURES = (
    lambda candidate: length(candidate.match) >= 16,
    lambda candidate: candidate.before.rlike(r"""[:=] ?["']?\z"""),
    lambda candidate: candidate.before.rlike(r"[\p{L}\p{N}/]\z")
    | candidate.after.rlike(r"^[\p{L}\p{N}/]"),
)


def build_vote_matrix() -> np.ndarray:
    """Return each labeler's vote when a rule fires, with shape (rules, labelers). 0 means abstain."""
    labelers = list(dict.fromkeys((rule.kind, rule.labeler) for rule in LABELING_RULES))
    return np.array(
        [
            [rule.vote * ((rule.kind, rule.labeler) == key) for key in labelers]
            for rule in LABELING_RULES
        ]
    )
