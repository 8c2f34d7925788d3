"""SQL expressions that extract candidate PII spans and their format and context features.

A *base* generator's matches count as PII if they pass its validation check. The other generators
favour recall, may overlap, and rely on a model to classify their matches. The patterns run in
linear time and constant stack space: their quantifiers are possessive or bounded, and matching
does not restart within a run of characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from ledgerwatch.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 32


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _is_card_number(value: str) -> str:
    """Return SQL that tests whether a value has 13 to 19 digits and passes the Luhn check."""
    luhn_sum = """aggregate(
        transform(split(digits, ''), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, term) -> total + IF(term > 9, term - 9, term))"""
    is_valid = f"IF(length(digits) BETWEEN 13 AND 19, {luhn_sum} % 10 = 0, false)"
    return let(is_valid, digits=f"reverse({_digits(value)})")


@dataclass(frozen=True)
class SpanGenerator:
    """A regex-based extractor for candidate spans of one ``kind``.

    Attributes:
        needs: SQL prefilter on ``content`` and ``has_digit`` that is true whenever the pattern can
            match. It skips the regex search for most texts.
        check: SQL predicate that validates ``span.value`` for a base generator.
        typical: regex for formats that are almost unique to this kind.
        cues: context keywords that often precede this kind.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    check: str = "true"
    typical: str = "(?!)"
    cues: str = "(?!)"

    def spans(self) -> str:
        """Return SQL for leftmost non-overlapping ``content`` matches, with offsets and context."""
        span_structs = let(
            f"""transform(matches, (value, at) -> struct(
                '{self.kind}' AS kind, ends[at] - length(value) AS start, ends[at] AS end, value,
                right(gaps[at], {CONTEXT_CHARS}) AS before,
                left(gaps[at + 1], {CONTEXT_CHARS}) AS after))""",
            gaps=f"split(content, r'{self.pattern}')",
            strides="transform(matches, (value, at) -> length(gaps[at]) + length(value))",
            ends=prefix_scan("strides"),
        )
        matches = f"IF({self.needs}, regexp_extract_all(content, r'{self.pattern}', 0), array())"
        return let(f"IF(size(matches) > 0, {span_structs}, array())", matches=matches)


def _contains_any(*substrings: str) -> str:
    return " OR ".join(f"contains(content, '{substring}')" for substring in substrings)


BASE_GENERATORS = (
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _contains_any("@"),
    ),
    SpanGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check="forall(split(span.value, '[.]'), part -> double(part) <= 255)",
    ),
    SpanGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9])++", check=_is_card_number("span.value")
    ),
    SpanGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"has_digit AND {_contains_any('+')}",
        check=f"length({_digits('span.value')}) BETWEEN 9 AND 15",
    ),
)

_SPELLED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"

LEARNED_GENERATORS = (
    SpanGenerator(
        "mailbox",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+"
        rf"(?:@| @ | ?[\[(](?:at|AT)[\])] ?| (?:at|AT) (?={_DOMAIN_LABEL}{_SPELLED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_SPELLED_DOT}){_DOMAIN_LABEL}){{1,8}}",
        _contains_any("@", "[", "(", " dot ", " DOT "),
        typical=r"(?i)(?:\S@|[\[(]at|\bdot\b).*\W(?:com|org|net|edu|gov|info|[a-z]{2})$",
        cues="e?mail|contact|write to|reach|kontakt|correo|courriel",
    ),
    SpanGenerator(
        "telephone",
        r"[+(0-9](?<![\w+(].)[0-9 ()./-]{5,18}[0-9](?![0-9])",
        typical=r"^(?:\(\d{3}\) ?|(?:1-)?\d{3}[.-])\d{3}[.-]\d{4}$",
        cues="phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    SpanGenerator(
        "account",
        r"[A-Z0-9](?<!\w.)(?:[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
        r"|[0-9]{3}(?:[ .-]?[0-9]{2,6}){2,3})(?![0-9])",
        typical=r"^[A-Z]{2}\d{2}(?: ?[A-Z0-9]){14,}$",
        cues="card|visa|account|iban|konto|karte|compte|carte|cuenta|tarjeta",
    ),
    SpanGenerator(
        "identity",
        r"[A-Z0-9](?<![\w-].)(?:[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}|[0-9]{3} [0-9]{6}"
        r"|[A-Z]?[0-9]{6,10})(?![\w-])",
        typical=r"^\d{3}-\d{2}-\d{4}$",
        cues="ssn|social security|passport|tax id|driver|ausweis|passeport|pasaporte",
    ),
    SpanGenerator(
        "birthdate",
        r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})"
        r"(?![0-9])",
        cues="born|birth|dob|geboren|naissance|nacimiento",
    ),
    SpanGenerator(
        "device",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        _contains_any(":"),
        typical=r"(?::.*){5}|^\p{XDigit}{4}:.*::|^fe80::",
        cues="ip|mac|address|host",
    ),
    SpanGenerator(
        "secret",
        r"(?<!\w)(?<=[=:] ?[\x22\x27]?)[\w+][\w+/!#$%&*.=-]{7,}+",
        _contains_any("=", ":"),
        typical=r"^(?:AKIA|gh[pos]_|sk-|xox[bp]-|eyJ)",
        cues=r"(?:token|secret|passw\w+|pwd|key)\W*$",
    ),
)

KINDS = [generator.kind for generator in (*BASE_GENERATORS, *LEARNED_GENERATORS)]

# Keywords before a number and units after it that indicate it is not PII.
NON_PII_CUES = (
    "order|invoice|isbn|serial|version|part|item|ticket|total|commit|sha|checksum"
)
UNITS = "kg|km|bytes|units|people|usd|eur"


def _match_by_kind(expr: str, patterns: Sequence[str]) -> str:
    cases = (
        f"WHEN '{generator.kind}' THEN {expr} RLIKE r'{p}'"
        for generator, p in zip(LEARNED_GENERATORS, patterns)
    )
    return f"CASE span.kind {' '.join(cases)} END"


FEATURES = (
    *(f"span.kind = '{generator.kind}'" for generator in LEARNED_GENERATORS),
    "least(length(span.value), 64)",
    f"least(length({_digits('span.value')}), 32)",
    r"least(regexp_count(span.value, r'[^\p{L}\p{N}]'), 8)",
    _is_card_number("span.value"),
    _match_by_kind(
        "span.value", [generator.typical for generator in LEARNED_GENERATORS]
    ),
    _match_by_kind(
        "span.before",
        [
            rf"(?iu)(?<!\pL)(?:{generator.cues})(?!\pL)"
            for generator in LEARNED_GENERATORS
        ],
    ),
    rf"span.before RLIKE r'(?i)\b(?:{NON_PII_CUES})\b'",
    rf"span.after RLIKE r'(?i)^ ?(?:{UNITS})\b'",
    r"span.before RLIKE r'[\p{L}\p{N}/#$]\z' OR span.after RLIKE r'^[\p{L}/]'",
)
FEATURE_ARRAY = f"array({', '.join(f'int({feature})' for feature in FEATURES)})"

BASE_SPANS = f"concat({', '.join(f'filter({generator.spans()}, span -> {generator.check})' for generator in BASE_GENERATORS)})"
CANDIDATE_SPANS = (
    f"concat({', '.join(generator.spans() for generator in LEARNED_GENERATORS)})"
)


def bind_text(body: str, text_sql: str) -> str:
    """Bind ``content`` and ``has_digit`` in ``body`` from ``text_sql``, treating null as empty."""
    return let(
        body, content=f"coalesce({text_sql}, '')", has_digit="content RLIKE '[0-9]'"
    )
