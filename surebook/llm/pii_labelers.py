"""Where personal data might be, and the weak labelers that vote on each such candidate. Built-in functions only.

A labeler gives 1 for personal, -1 for harmless or 0 to abstain. None of them needs to be right, or to vote often.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from surebook.llm.spans import find_matches

# Gazetteers: common given names, surnames, street types and top-level domains, then words of things that are no person.
GIVEN_NAMES = """
    ahmed alice andrew anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma fatima george
    hans jack james jane jean jennifer john jose joseph juan julia klaus laura linda lucy maria marie mary michael
    mohammed oliver olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas wei william
""".split()
SURNAMES = """
    ali anderson becker bernard brown chen davies davis dubois evans fischer garcia gonzalez harris jackson johnson
    jones khan kim lee lopez martin martinez meyer miller moore müller nguyen patel roberts robinson rodriguez schmidt
    schneider singh smith taylor thompson walker wang weber williams wilson wright zhang
""".split()
STREET_TYPES = "avenue boulevard close crescent drive lane place road square street terrace way".split()
MAIL_DOMAINS = "au ca com de edu es fr gov info io it net nl org uk".split()
NON_PERSONAL_WORDS = """
    bank college commons company corporation council foundation hospital inc institute kingdom licence license limited
    ltd museum noreply postmaster public republic reserved school software states university webmaster
""".split()
# How numbers begin: the large card issuers, common calling codes, and addresses that lead to no machine of a person.
CARD_ISSUER_PATTERN = r"\A(4|5[1-5]|2[2-7]|3[47]|6011|65)"
CALLING_CODE_PATTERN = r"\A(\+(1|33|34|39|44|49|61|81|86|91)|\(?0[1-7])"
RESERVED_IP_PATTERN = r"\A(0|127|255)\."

# Words that announce personal data of each kind, and words that announce a harmless number or title.
PERSONAL_CUES = {
    "email": "contact email mail write".split(),
    "ip": "client host ip login visitor".split(),
    "card": "amex card credit debit mastercard visa".split(),
    "phone": "call fax mobile phone ring tel telephone".split(),
    "id_number": "insurance nino passport security ssn".split(),
    "address": "address home lives resides".split(),
    "name": "dear dr frau herr madame miss monsieur mr mrs ms name prof señor señora signed".split(),
}
TECHNICAL_CUES = (
    "build chapter invoice isbn model order release serial sku version".split()
)
PII_KINDS = list(PERSONAL_CUES)

_CUE_WINDOW_WORDS = 3
_CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"
_TITLE_PATTERN = f"(?iu:{'|'.join(PERSONAL_CUES['name'])})"
_OCTET_PATTERN = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(least, most)


def _passes_luhn(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _matches_pattern(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _constant_predicate(answer: bool | None) -> Callable[[Column], Column]:
    return lambda _value: lit(answer).cast("boolean")


class CandidateFinder(NamedTuple):
    """A source of candidates: the matches of ``pattern`` that are ``possible``, in texts that contain ``marker``.

    ``valid`` checks the format, or is null if there is none. A valid candidate that is ``decisive`` needs no votes.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = _constant_predicate(None)
    decisive: Callable[[Column], Column] = _constant_predicate(False)
    possible: Callable[[Column], Column] = _constant_predicate(True)
    marker: str = ""


# The patterns use possessive repeats and start only at the beginning of a run. That changes no match, but keeps a
# very long run of letters or digits from overflowing the stack or taking quadratic time.
CANDIDATE_FINDERS = (
    CandidateFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=_constant_predicate(True),
        decisive=_constant_predicate(True),
        marker="@",
    ),
    CandidateFinder(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?\[at] ?[\w-]++(?:(?:\.| ?\[dot] ?)[\w-]++)++",
        valid=_constant_predicate(True),
        marker="[at]",
    ),
    CandidateFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid=_matches_pattern(rf"\A(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"),
        decisive=_constant_predicate(True),
    ),
    CandidateFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn,
        _has_digit_count(16, 19),
        possible=_has_digit_count(13, 19),
    ),
    CandidateFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=_has_digit_count(8, 15),
        decisive=_constant_predicate(True),
        marker="+",
    ),
    CandidateFinder(
        "phone",
        r"[(0-9](?<![\w+.-].)(?<![0-9] .)[0-9]{1,5}(?:\) ?|[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        valid=_has_digit_count(10, 11),
    ),
    # United States social security numbers and United Kingdom national insurance numbers.
    CandidateFinder(
        "id_number",
        r"[0-9A-Z](?<![\w-].)(?:[0-9]{2}-[0-9]{2}-[0-9]{4}|[A-Z](?: ?[0-9]{2}){3} ?[A-D])(?![\w-])",
        valid=_matches_pattern(
            r"\A((?!000|666|9)[0-9]{3}-(?!00)..-(?!0000)|[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z])"
        ),
    ),
    CandidateFinder(
        "address", rf"[0-9](?<![\w.-].)[0-9]{{0,3}}(?: {_CAPITALISED_PATTERN}){{2,3}}"
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_TITLE_PATTERN} ){_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN}){{1,2}}",
    ),
)


def _contains_any_word(candidate: Column, field: str, words: list[str]) -> Column:
    return arrays_overlap(candidate[field], split(lit(" ".join(words)), " "))


def _has_name_part(candidate: Column, parts: list[str]) -> Column:
    return _contains_any_word(candidate, "words", parts) & (
        size(array_distinct(candidate["words"])) > 1
    )


def _dispatch_by_kind(candidate: Column, tests: dict[str, Column]) -> Column:
    return coalesce(
        *(when(candidate["kind"] == kind, test) for kind, test in tests.items())
    )


def _vote_on_known_values(candidate: Column) -> Column:
    tests = {
        "email": get(candidate["words"], size(candidate["words"]) - 1).isin(
            MAIL_DOMAINS
        ),
        "card": candidate["value"].rlike(CARD_ISSUER_PATTERN),
        "phone": candidate["value"].rlike(CALLING_CODE_PATTERN),
        "address": _contains_any_word(candidate, "words", STREET_TYPES),
        "name": _has_name_part(candidate, GIVEN_NAMES),
    }
    return when(_dispatch_by_kind(candidate, tests), 1)


def _vote_on_non_personal_values(candidate: Column) -> Column:
    return when(
        _contains_any_word(candidate, "words", NON_PERSONAL_WORDS)
        | candidate["value"].rlike(RESERVED_IP_PATTERN),
        -1,
    )


def _vote_on_personal_cues(candidate: Column) -> Column:
    tests = {
        kind: _contains_any_word(candidate, "cues", cues)
        for kind, cues in PERSONAL_CUES.items()
    }
    return when(_dispatch_by_kind(candidate, tests), 1)


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_format": lambda each: when(each["is_valid"], 1).when(~each["is_valid"], -1),
    "regex_monotony": lambda each: when(
        each["value"].rlike(r"(\p{Lu}\p{Ll}++) \1|\A(\d)(?:\D?\2)++\z"), -1
    ),
    "gazetteer_listed": _vote_on_known_values,
    "gazetteer_surname": lambda each: when(_has_name_part(each, SURNAMES), 1),
    "gazetteer_impersonal": _vote_on_non_personal_values,
    "context_personal": _vote_on_personal_cues,
    "context_technical": lambda each: when(
        _contains_any_word(each, "cues", TECHNICAL_CUES), -1
    ),
}


def find_candidates(text: Column) -> Column:
    """The spans that might be personal, each with its ``kind``, ``is_certain``, ``votes`` and ``traits``.

    ``traits`` describe the span and its neighbours in words, for a classifier to generalise from.
    """
    found = concat(*(_apply_finder(finder, text) for finder in CANDIDATE_FINDERS))
    return transform(transform(found, _with_words_and_cues), _apply_labelers)


def _apply_finder(finder: CandidateFinder, text: Column) -> Column:
    def checked(match: Column) -> Column:
        value = match["value"]
        match = match.withField("kind", lit(finder.kind)).withField(
            "is_valid", finder.valid(value)
        )
        return match.withField("is_decisive", finder.decisive(value))

    found = find_matches(when(text.contains(finder.marker), text), finder.pattern)
    return transform(
        F.filter(found, lambda match: finder.possible(match["value"])), checked
    )


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _with_words_and_cues(match: Column) -> Column:
    cues = F.slice(reverse(_tokenise(match["before"])), 1, _CUE_WINDOW_WORDS)
    return match.withField("words", _tokenise(match["value"])).withField("cues", cues)


def _apply_labelers(each: Column) -> Column:
    traits = {
        "shape": regexp_replace(
            regexp_replace(each["value"], r"\p{L}+", "a"), "[0-9]", "9"
        ),
        "first": get(each["words"], 0),
        "last": get(each["words"], size(each["words"]) - 1),
        "previous": get(each["cues"], 0),
        "second previous": get(each["cues"], 1),
        "next": get(_tokenise(each["after"]), 0),
    }
    named = (
        concat(each["kind"], lit(f" {name} "), value) for name, value in traits.items()
    )
    return struct(
        *(each[name].alias(name) for name in ("start", "end", "kind")),
        (each["is_decisive"] & each["is_valid"]).alias("is_certain"),
        array(
            *(coalesce(labeler(each), lit(0)) for labeler in LABELERS.values())
        ).alias("votes"),
        F.filter(array(*named), lambda trait: trait.isNotNull()).alias("traits"),
    )
