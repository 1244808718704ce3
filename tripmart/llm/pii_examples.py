"""Synthetic labelled sentences for training the span model when no annotated text is available.

All names, numbers and credentials are fake and come from a seeded random generator.
"""

from collections.abc import Callable
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import create_local_df

# Template placeholders: each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "&": digits + "ABCDEF",
    "*": ascii_letters + digits,
}
_FILLER_WORDS = "the a of and we then it was for this with our see here also very new other same".split()
_ENDINGS = " ", " ", " ", ". ", ", ", "\n", "!! ", ") "
_HEX_KEY_TEMPLATES = ["%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40]
_DATE_TEMPLATES = ["19##-0#-1#", "200#-0#-2#", "1#.0#.19##", "0#/2#/19##", "#/1#/##"]

ValueTemplate = str | Callable[[Random], str]


def _fill_template(template: ValueTemplate, random: Random) -> str:
    if callable(template):
        return template(random)
    return "".join(
        random.choice(_ALPHABETS.get(character, character)) for character in template
    )


def _generate_iban(random: Random) -> str:
    country, bban = random.choice(["DE", "FR", "ES", "NL"]), "#" * random.choice(
        [14, 18, 20]
    )
    bban = _fill_template(bban, random)
    remainder = (
        int("".join(str(int(character, 36)) for character in f"{bban}{country}00")) % 97
    )
    iban = f"{country}{98 - remainder:02d}{bban}"
    return random.choice(["", " "]).join(
        iban[idx : idx + 4] for idx in range(0, len(iban), 4)
    )


# Each case is (PII kind or None for a negative example, context prefixes, value templates).
_CASES: list[tuple[str | None, list[str], list[ValueTemplate]]] = [
    (
        "email",
        ["", "", "write to ", "e-mail: "],
        [
            "~~~~ at ~~~~~~ dot com",
            "~~~~~~## [at] ~~~~ [dot] org",
            "~~~.~~~~~(at)~~~~~.net",
            "~~~~ dot ~~~ at ~~~~~~~ dot co dot uk",
            "~~~~~ AT ~~~~ DOT edu",
            "~~~~~ @ ~~~~~~.com",
        ],
    ),
    (
        None,
        [""],
        [
            "look at ~~~~~~.com",
            "~~~~ at ~~~~.~~~~",
            "starts at #.##",
            "~~ at ~~~ dot ~~~~",
        ],
    ),
    (
        "ip",
        ["", "client address ", "login from "],
        [":".join(["%%%%"] * 8), "2001:db8::%%%%:%%%:%%%%", "fe80::%%%:%%%%:%%%%:%%%%"],
    ),
    (None, ["", "at ", "ratio "], ["1#:2#:3#", "#:#:#", "0#:1#:2#:0#", "abc::def"]),
    (
        "card",
        ["", "", "card number ", "Visa: ", "payment with "],
        ["#" * 16, "#### #### #### ####", "####-####-####-####", "3### ###### #####"],
    ),
    (
        None,
        ["order ", "tracking no. ", "serial: ", "SKU"],
        ["#" * 16, "#" * 15, "####-" * 3 + "####"],
    ),
    (
        "phone",
        ["", "call ", "Tel: ", "phone number is ", "fax "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ],
    ),
    (
        "phone",
        ["call me on ", "Tel. ", "mobile: "],
        ["#" * 10, "0" + "#" * 10, "###-####"],
    ),
    (
        None,
        ["", "", "in ", "total "],
        ["#" * 6, "#" * 8, "#" * 10, "#" * 13, "19##-20##", "##.####"],
    ),
    (
        None,
        ["", "values "],
        ["## ## ##", "## ### ###", "###.###.###", "####.##", "###-###"],
    ),
    (
        None,
        ["ISBN ", "invoice ", "part no. ", "ticket #"],
        ["###-###-####", "###-##-####", "#" * 9],
    ),
    ("national_id", ["", "SSN ", "social security number: "], ["###-##-####"]),
    ("national_id", ["SSN: ", "tax id ", "passport no. "], ["#" * 9, "### ## ####"]),
    (None, ["", "$", "population "], ["#" * 9, "#" * 7]),
    ("account", ["", "IBAN ", "transfer to "], [_generate_iban]),
    (
        None,
        ["", "model ", "serial "],
        ["^^##^^^^########", "^^## #### ####", "^^" + "#" * 18],
    ),
    (
        "birth_date",
        ["born on ", "date of birth: ", "DOB ", "geboren am "],
        _DATE_TEMPLATES,
    ),
    (None, ["", "", "on ", "published ", "updated: "], _DATE_TEMPLATES),
    (
        "secret",
        ['token = "', "api_key: ", "SECRET=", "Authorization: Bearer ", "the key is "],
        [*_HEX_KEY_TEMPLATES, "*" * 24, "*" * 40, "*" * 42 + "=="],
    ),
    ("secret", ["", "use "], ["~~_" + "*" * 36, "~~-" + "*" * 48]),
    (
        "secret",
        ["password: ", 'pwd = "', "PASSWORD="],
        ["~~~~~~#", "*" * 10, "^~~~~~##!", "~" * 9],
    ),
    (None, ["", "commit ", "sha256: ", 'checksum = "'], _HEX_KEY_TEMPLATES),
    (
        None,
        ["", "see ", "path: "],
        [
            "~" * 22,
            "^" * 26,
            "^" + "~" * 30,
            "~~~~-~~~~~~-~~~-~~~~~-20##",
            "/~~~/~~~~~#/~~~~~~_~~~~",
        ],
    ),
    (
        None,
        ["note: ", 'name = "', "color=", "as follows: "],
        ["~" * 8, "^~~~~~~", "~~~~~#", "#" * 6],
    ),
    (None, ["http:", "https:"], ["//~~~~~~.com/~~~~", "//www.~~~~.org/~~/#####"]),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate sentences with ``doc_id``, ``text`` and labelled PII ``spans`` (kind, start, end)."""
    random = Random(seed)

    def generate_filler() -> str:
        return "".join(
            f"{word} " for word in random.choices(_FILLER_WORDS, k=random.randrange(6))
        )

    def generate_example(doc_id: int) -> tuple:
        kind, prefixes, templates = _CASES[doc_id % len(_CASES)]
        prefix = generate_filler() + random.choice(prefixes)
        value = _fill_template(random.choice(templates), random)
        suffix = '"' * prefix.endswith('"') + random.choice(_ENDINGS)
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        return (
            doc_id,
            prefix + value + suffix + generate_filler(),
            [span] if kind else [],
        )

    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_local_df(spark, map(generate_example, range(count)), schema)
