"""Synthetic training data for the PII detector, used when a corpus has no labelled spans.

Each sentence contains one random value: either PII or a hard negative that resembles it.
No value comes from a real person.
"""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Format placeholders: # digit, % hex digit, ^ uppercase letter, ~ word, ! Luhn check digit.
_ALPHABETS = {"#": string.digits, "%": "0123456789abcdef", "^": string.ascii_uppercase}
_PHONES = ["(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####"]
_NUMBERS = [
    "0## #######",
    "0# ## ## ## ##",
    "### ### ###",
    "##########",
    "###-####",
    "0###/#####",
]
_LONG_NUMBERS = [
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "############",
]
_ID_DOCUMENTS = ["#########", "^########", "^^#######", "#### ######", "### ## ####"]
_DATES = ["19##-0#-1#", "1#.0#.19##", "#/2#/20##"]
_KEYS = ["%" * 40, "%" * 32, "~##^~#^", "^~_~####"]
_IBANS = [
    "^^## #### #### #### #### ##",
    "^^####################",
    "^^## ^^^^ #### #### #### ##",
]
_DEVICES = ["2001:db8::%%%:%%%%", "%%:" * 5 + "%%", "%%%%:" * 7 + "%"]
_NO_CUES = [""]

# Each template is (kind, prefixes, value formats). The kind is None for hard negatives.
EXAMPLE_TEMPLATES = (
    ("mailbox", ["", "email ", "contact: "], ["~é~@~.org", "~@~ü.de", "ñ~.##@~.~.com"]),
    (
        "mailbox",
        ["", "write to "],
        ["~ [at] ~ [dot] com", "~(at)~.net", "~.~ at ~ dot org"],
    ),
    ("mailbox", ["email ", "contact: ", "reach me: "], ["~ @ ~.com", "~ at ~ dot ~"]),
    (None, _NO_CUES, ["~ at ~ dot ~", "## @ #.##", "~ @ ~.~"]),
    ("telephone", ["", "call ", "phone: "], _PHONES),
    ("telephone", ["call me on ", "Tel. ", "mobile ", "Telefon: ", "fax "], _NUMBERS),
    (
        None,
        ["order ", "part no. ", "serial ", "ticket "],
        _PHONES + _NUMBERS + ["###-##-####"],
    ),
    (None, _NO_CUES, _NUMBERS + _ID_DOCUMENTS),
    (
        None,
        _NO_CUES,
        ["19##-20##", "#.##.###", "###.##.###.#", "# ### ### kg", "###.######"],
    ),
    (None, ["", "ISBN "], ["978-#-###-#####-#", "978##########"]),
    (
        "account",
        ["", "IBAN ", "card "],
        [*_IBANS, "4###.####.####.###!", "5### #### #### ###!"],
    ),
    (
        "account",
        ["card number ", "account no. ", "Konto ", "my Visa is "],
        _LONG_NUMBERS,
    ),
    (None, ["", "", "order ", "invoice "], _LONG_NUMBERS),
    ("identity", ["", "SSN "], ["###-##-####"]),
    (
        "identity",
        ["passport no. ", "social security number ", "tax id: ", "Ausweis "],
        _ID_DOCUMENTS,
    ),
    ("birthdate", ["born on ", "date of birth: ", "DOB ", "geboren am "], _DATES),
    (None, ["", "published ", "due on ", "updated: "], _DATES),
    ("device", ["", "from IP ", "MAC "], _DEVICES),
    (None, ["", "at ", "host log "], ["1#:3#:0#", "#:#:#", "0#:1#:2#:##"]),
    (
        "secret",
        ['token = "', "password: ", "api_key=", "SECRET = '", "Passwort: "],
        _KEYS,
    ),
    (
        "secret",
        ["value: ", "auth="],
        ["AKIA" + "^" * 16, "ghp_" + "%" * 36, "sk-" + "%" * 32],
    ),
    (
        None,
        ["commit: ", 'checksum = "', "id=", "name: ", "note: "],
        [*_KEYS, "~~", "~.~_~"],
    ),
    (None, ["key: ", "token = ", "the secret: "], ["~~", "~.~_~"]),
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))


def _random_value(value_format: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return (
            _random_word(rng) if match[0] == "~" else rng.choice(_ALPHABETS[match[0]])
        )

    value = re.sub("[#%^~]", fill_placeholder, value_format)
    digits = map(int, reversed(re.findall("[0-9]", value)))
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return value.replace("!", str(-luhn_sum % 10))


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate labelled sentences as a DataFrame of ``text`` and its PII ``spans``."""
    rng, examples = random.Random(seed), []
    for kind, prefixes, value_formats in rng.choices(EXAMPLE_TEMPLATES, k=num_examples):
        prefix = "".join(
            f"{_random_word(rng)} " for _ in range(rng.randrange(4))
        ) + rng.choice(prefixes)
        value = _random_value(rng.choice(value_formats), rng)
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        suffix = rng.choice(
            [
                "",
                f" {_random_word(rng)}",
                f", {_random_word(rng)}",
                f'" {_random_word(rng)}',
            ]
        )
        examples.append(
            {"text": prefix + value + suffix, "spans": [span] if kind else []}
        )
    examples_array = F.from_json(
        F.lit(json.dumps(examples)), f"array<struct<{LABELLED_SCHEMA}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(examples_array))
