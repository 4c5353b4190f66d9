"""PII candidate patterns and three labeling functions, implemented as column expressions.

A labeler reads a candidate's ``span`` and the text ``before`` and ``after`` it. It votes 1 for
PII, -1 for non-PII, or 0 to abstain.

Quantifiers are possessive, and matches start only at the beginning of a run of matching characters.
This does not change the results, but keeps matching time linear and avoids stack overflows on very
long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

LABELERS = ("regex", "gazetteer", "context")

# Gazetteers: common given names, street suffixes and email top-level domains.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Charles
    Claudia Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa
    Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Mohammed Monika Nathalie
    Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Priya Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
MAIL_DOMAINS = (
    "at au ca ch com de edu es eu fr gov info io it mx net nl org uk us".split()
)
# Words that typically precede a non-personal identifier, such as an order or serial number.
NON_PII_CONTEXT_WORDS = (
    "build code invoice isbn item model order part release serial sku version".split()
)

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NOT_A_TITLE = "(?!(?:Dear|Dr|Frau|Herr|Mr|Mrs|Ms) )"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAIL_CUES = "e-?mail|mail|contact|write|reach|correo|courriel"
_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_KNOWN_MAIL_DOMAIN_PATTERN = rf"\W({'|'.join(MAIL_DOMAINS)})$"


@dataclass(frozen=True)
class Finder:
    """A candidate pattern for one ``kind`` of PII, with its labeler configuration.

    A text is searched for ``pattern`` only if it matches the cheaper ``hint`` prefilter. A ``base``
    finder's matches are PII if and only if they are ``valid``. ``listed`` matches spans found in
    the gazetteer; if ``complete`` is set, the gazetteer labeler votes against all other spans.
    ``cues`` matches context words that typically precede this kind of span.
    """

    kind: str
    pattern: str
    hint: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    complete: bool = False
    base: bool = False


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _passes_luhn(span: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(span)), "(?!$)")
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return when(
        length(_extract_digits(span)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(span: Column) -> Column:
    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)", "$2$1")
    char_values = transform(
        split(rotated, "(?!$)"), lambda char: conv(char, 36, 10).cast("int")
    )
    remainder = aggregate(
        char_values,
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return remainder == 1


FINDERS = (
    Finder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        valid=isnotnull,
        listed=_KNOWN_MAIL_DOMAIN_PATTERN,
        base=True,
    ),
    Finder(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        cues="ip|address|client|host|login",
        valid=lambda span: span.rlike(rf"^({_OCTET}\.){{3}}{_OCTET}$"),
        base=True,
    ),
    Finder(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        valid=_passes_luhn,
        listed="^(2[2-7]|3[0-9]|4|5[0-8]|6[0-9])[0-9 -]{10}",
        complete=True,
        base=True,
    ),
    Finder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        valid=lambda span: length(_extract_digits(span)).between(9, 15),
        listed=r"^\+(1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
        base=True,
    ),
    Finder(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++",
        hint=r"[\[(]at",
        cues=_MAIL_CUES,
        valid=isnotnull,
        listed=_KNOWN_MAIL_DOMAIN_PATTERN,
    ),
    Finder(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        valid=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9]"),
    ),
    Finder(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues="ssn|social security",
        valid=lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Finder(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint="[0-9]",
        cues="account|bank|compte|cuenta|iban|konto",
        valid=_passes_mod_97,
        listed="^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    Finder(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        hint="[0-9]",
        cues="address|deliver|lives?|moved|resides?|ship",
        listed=rf" ({'|'.join(STREET_WORDS)})\b",
        complete=True,
    ),
    Finder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_NOT_A_TITLE}({_CAPITALISED}) (?!\1\b){_CAPITALISED}",
        hint=rf"{_CAPITALISED} \p{{Lu}}",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|named|señora?|signed",
        listed=f"^({'|'.join(GIVEN_NAMES)}) ",
        complete=True,
    ),
)


def lookup_by_finder(build_expr: Callable[[Finder], Column]) -> Column:
    """Select each candidate's expression by its ``finder`` column, an index into ``FINDERS``."""
    cases = (
        when(col("finder") == i, build_expr(finder)) for i, finder in enumerate(FINDERS)
    )
    return coalesce(*cases)


def is_valid(finder: Finder) -> Column:
    """Return whether the span passes format validation, or null if the finder has no validator."""
    return finder.valid(col("span")) if finder.valid else lit(None).cast("boolean")


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression. Candidates must have a ``valid`` column."""
    starts_mid_token = col("before").rlike(r"[\p{L}\p{N}][./-]?\z")
    ends_mid_token = col("after").rlike(r"^[./-]?[\p{L}\p{N}]")
    regex_vote = (
        when(starts_mid_token | ends_mid_token | ~col("valid"), -1)
        .when(col("valid"), 1)
        .otherwise(0)
    )
    return dict(
        zip(
            LABELERS,
            [
                regex_vote,
                lookup_by_finder(_gazetteer_vote),
                lookup_by_finder(_context_vote),
            ],
        )
    )


def _gazetteer_vote(finder: Finder) -> Column:
    if finder.listed is None:
        return lit(0)
    return when(col("span").rlike(finder.listed), 1).otherwise(
        -1 if finder.complete else 0
    )


def _context_vote(finder: Finder) -> Column:
    has_non_pii_cue = col("before").rlike(
        rf"(?iU)\b({'|'.join(NON_PII_CONTEXT_WORDS)})(\W+(id|no|number))?\W*\z"
    )
    has_pii_cue = col("before").rlike(rf"(?iU)\b({finder.cues})(\W+\w+){{0,2}}\W*\z")
    return when(has_non_pii_cue, -1).when(has_pii_cue, 1).otherwise(0)
