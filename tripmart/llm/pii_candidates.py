"""Candidate PII span generation and extraction of format and context features.

Patterns use possessive or bounded quantifiers and match only from the start of a character run, so
they take linear time and constant stack space on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    forall,
    get,
    inline_outer,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tripmart.llm.documents import keyed_texts
from tripmart.llm.expressions import let, text_or_empty

_CHARS_BEFORE, _CHARS_AFTER = 40, 16


def _count(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: _count(value, "[0-9]").between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        number = digit.cast("int") * (1 + idx % 2)
        return when(number > 9, number - 9).otherwise(number)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(_digit_count_between(13, 19)(value), total % 10 == 0).otherwise(False)


def _is_ipv4_address(value: Column) -> Column:
    """Check that every octet is at most 255, allowing any number of leading zeros."""
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end; mod 97 must be 1."""

    def update_remainder(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    remainder = aggregate(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
    )
    return when(value.rlike("^[A-Z]{2}[0-9]{2}"), remainder == 1).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidate spans for one PII kind.

    If ``test`` is set, matches that pass it are marked certain and the rest are dropped. Otherwise
    the model scores them. ``needs`` is a prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    test: Callable[[Column], Column] | None = None


_AT, _DOT = (
    rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("(?:at|AT|@)", r"(?:dot|DOT|\.)")
)
_NAME = r"[\w+-]{1,64}+"
_DIGIT_RUN_START = r"(?<![0-9])"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        test=lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", _DIGIT_RUN_START + r"[0-9]++(?:\.[0-9]++){3}", test=_is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", test=_is_card_number),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", test=_digit_count_between(9, 15)
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-]){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,3}}"
        rf"{_AT}{_NAME}(?:(?:\.|{_DOT}){_NAME}){{1,4}}",
        needs=r"[\[(@]|dot |DOT |\.\w| \. ",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        needs=":",
    ),
    CandidateGenerator(
        "card",
        _DIGIT_RUN_START + r"\d{4}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_RUN_START + r"(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\d)",
    ),
    CandidateGenerator(
        "national_id", _DIGIT_RUN_START + r"\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "account",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", _DIGIT_RUN_START + r"\d{1,4}[./-]\d{1,2}[./-]\d{2,4}(?!\d)"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}"),
    CandidateGenerator(
        "secret", r"""(?<=[:=] ?["']?)[^\s"':=,;]{6,}(?<![.)])""", needs="[:=]"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Keywords that typically precede each PII kind, and keywords that precede similar non-PII values.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv6|address|client|login|connected",
    "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|reach|contact|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id|taxpayer|passport",
    "account": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "token|secret|key|apikey|password|passwd|pwd|bearer|auth|passwort|contraseña",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|serial|tracking|part|ticket|version|build|commit|checksum|sha1|sha256"
    "|md5|digest|published|released|updated|total|population|pages|model|figure|table"
)
_UNITS = "km|kg|ms|bytes|usd|eur|dollars|euros|people|units|items|views"


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate: ``document``, ``generator``, ``kind``, ``start``, ``end``,
    ``value``, the context ``before`` and ``after``, and ``certain`` (null if the model must score it).

    A document with no candidates gets one row of nulls. Offsets are in code points and computed as
    cumulative sums of match and gap lengths, since searching for each match would be quadratic.
    """
    text = text_or_empty()

    def extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all(text, lit(generator.pattern), 0),
                lambda value, idx: struct(
                    lit(generator_id).alias("generator"),
                    idx.alias("ordinal"),
                    value.alias("value"),
                    (length(gaps[idx]) + length(value)).alias("advance"),
                    substring(gaps[idx], -_CHARS_BEFORE, _CHARS_BEFORE).alias("before"),
                    substring(gaps[idx + 1], 1, _CHARS_AFTER).alias("after"),
                ),
            )

        gaps = split(text, generator.pattern)
        return let(
            gaps, lambda x: when(size(x) > 1, build_match_structs(x)).otherwise(array())
        )

    def extract_with_prefilter(prefilter: str) -> Column:
        matches = [
            extract_matches(idx, gen)
            for idx, gen in enumerate(GENERATORS)
            if gen.needs == prefilter
        ]
        return when(text.rlike(prefilter), concat(*matches)).otherwise(array())

    matches = concat(
        *map(extract_with_prefilter, dict.fromkeys(gen.needs for gen in GENERATORS))
    )
    candidates = keyed_texts(docs).select("document", inline_outer(matches)).distinct()

    generator_id = col("generator")
    value = col("value")
    certain = lit(None).cast("boolean")
    for idx, generator in enumerate(GENERATORS):
        if generator.test:
            certain = when(generator_id == idx, generator.test(value)).otherwise(
                certain
            )
    end = F.sum("advance").over(
        Window.partitionBy("document", "generator").orderBy("ordinal")
    )
    return candidates.repartition("document").select(
        "document",
        "generator",
        get(lit([gen.kind for gen in GENERATORS]), generator_id).alias("kind"),
        (end - length(value)).cast("int").alias("start"),
        end.cast("int").alias("end"),
        "value",
        "before",
        "after",
        certain.alias("certain"),
    )


def span_features() -> dict[str, Column]:
    """Return numeric feature columns for the output of ``generate_candidate_spans``."""
    value = col("value")
    before = lower("before")
    after = lower("after")

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,20}}\z")

    has_keyword = lit(False)
    for kind, keywords in _CONTEXT_KEYWORDS.items():
        has_keyword = when(col("kind") == kind, is_preceded_by(keywords)).otherwise(
            has_keyword
        )
    features = {
        **{f"is_{kind}": col("kind") == kind for kind in KINDS},
        "length": length(value),
        "digits": _count(value, "[0-9]"),
        "capitals": _count(value, "[A-Z]"),
        "groups": _count(value, "[A-Za-z0-9]+"),
        "switches": _count(value, "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "dots": _count(value, r"\."),
        "dashes": _count(value, "-"),
        "colons": _count(value, ":"),
        "slashes": _count(value, "/"),
        "bracketed": value.rlike(r"[\[(]"),
        "checksum_holds": _is_card_number(value) | _is_iban(value),
        "phone_shape": value.rlike(
            r"^(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\(?0\d+\)?[ ./-].*)$"
        ),
        "id_shape": value.rlike(r"^\d{3}-\d{2}-\d{4}$"),
        "has_year": value.rlike(r"(?<!\d)(?:19|20)\d\d(?!\d)"),
        "spelt_dot": value.rlike(r"(?i)\bdot\b"),
        "known_domain": value.rlike(r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|uk)$"),
        "cued": has_keyword,
        "harmless_cue": is_preceded_by(_NON_PII_KEYWORDS),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "after_currency": before.rlike(r"[$€£#] ?\z"),
        "before_unit": after.rlike(rf"^ ?(?:{_UNITS})\b"),
        "glued": before.rlike(r"(?:[\p{L}\d]|\d[.,-])\z")
        | after.rlike(r"^(?:[\p{L}\d]|[.,-]\d)"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
