"""Synthetic labelled findings for secret scanning. All credentials are random strings in publicly documented formats."""

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.starters.prose import word, random_words

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"
# Common API key prefixes.
_KEY_PREFIXES = (
    "",
    "",
    "AIza",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Config keys that hold secrets, followed by keys that hold non-secret values.
_SECRET_NAMES = """access_key api-key auth client_secret credential db_pass passphrase password private_key pwd
    token""".split()
_HARMLESS_NAMES = """author color date email file host id label language name note path status title url user
    version""".split()
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
)


def generate_labelled_findings(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows with ``before``, ``value``, ``after`` and a ``secret`` label that is true for half of them."""
    rng = Random(seed)
    rows = [_random_finding(rng, secret=i % 2 == 0) for i in range(num_rows)]
    return spark.createDataFrame(
        pa.table(
            list(zip(*rows, strict=True)), names=["before", "value", "after", "secret"]
        )
    )


def _random_finding(rng: Random, secret: bool) -> tuple[str, str, str, bool]:
    value, (prefix, suffix) = (
        _key(rng) if secret else _random_hard_negative(rng)
    ), rng.choice(_ASSIGNMENT_TEMPLATES)
    name = rng.choice(_SECRET_NAMES if secret else _HARMLESS_NAMES)
    context = rng.choices(
        ["prose", "assignment", "password", "header", "address"], [10, 6, 4, 1, 1]
    )[0]
    if context == "prose":
        prefix, suffix = "", rng.choice(["", ".", ","])
    elif context == "assignment":
        name = rng.choice([name, name.upper(), word(rng)])
    elif context == "password":
        name = rng.choice(_SECRET_NAMES)
        value = _random_password(rng) if secret else _random_placeholder(rng)
    elif context == "header":
        prefix = rng.choice(["Authorization: ", f"{name}: "])
        scheme = rng.choice(["Bearer", "Digest", "Negotiate"])
        prefix, value, suffix = (
            (f"{prefix}{scheme} ", value, "")
            if secret
            else (prefix, scheme, f" {_key(rng)}")
        )
    elif secret:
        prefix = f"postgres://{word(rng)}:"
        value = _random_password(rng)
        suffix = "@db.example.com"
    else:
        prefix = "https:"
        value = f"//{word(rng)}.example.com/{word(rng)}/{rng.randrange(9999)}"
        suffix = ""
    before = rng.choice(
        ["", *(random_words(rng, 3, 6) + separator for separator in "  \n")]
    )
    after = rng.choice(
        ["", *(separator + random_words(rng, 1, 3).lower() for separator in "  \n")]
    )
    return before + prefix.format(name), value, suffix + after, secret


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _key(rng: Random) -> str:
    generators = (
        lambda: rng.choice(_KEY_PREFIXES)
        + _random_string(rng, _LETTERS_AND_DIGITS, 20, 48),
        lambda: rng.choice(_KEY_PREFIXES)
        + _random_string(rng, _LETTERS_AND_DIGITS + "-_", 20, 48),
        lambda: _random_string(rng, _LETTERS_AND_DIGITS + "+/", 30, 88)
        + rng.choice(["", "=", "=="]),
        lambda: rng.choice(["AKIA", "ASIA"])
        + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        lambda: "eyJ"
        + ".".join(_random_string(rng, _LETTERS_AND_DIGITS, 17, 43) for _ in range(3)),
        lambda: _random_string(rng, _HEX, 18, 64),
    )
    return rng.choice(generators)()


def _random_password(rng: Random) -> str:
    word_based = (
        word(rng).capitalize()
        + _random_string(rng, string.digits, 2, 4)
        + rng.choice("!#$%*")
        + word(rng)
    )
    return rng.choice(
        [word_based, _random_string(rng, _LETTERS_AND_DIGITS + "!#$%*", 8, 20)]
    )


def _random_placeholder(rng: Random) -> str:
    name = rng.choice(_SECRET_NAMES)
    masks = (char * rng.randint(6, 24) for char in "x*")
    return rng.choice(
        [
            *masks,
            f"${{{name.upper()}}}",
            f"your_{name}_here",
            f"config.{name}",
            "REDACTED",
            random_words(rng, 1, 1),
        ]
    )


def _random_hard_negative(rng: Random) -> str:
    def random_digits(length: int) -> str:
        return _random_string(rng, string.digits, length, length)

    generators = (
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
        lambda: f"20{random_digits(2)}-{random_digits(2)}-{random_digits(2)}{rng.choice(['', 'T' + random_digits(6) + 'Z'])}",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: random_digits(rng.randint(6, 15)),
        lambda: random_digits(rng.randint(16, 19)),
        lambda: f"{rng.choice(['', '+1-'])}{random_digits(3)}-{random_digits(4)}-{random_digits(4)}-{random_digits(4)}",
        lambda: f"{word(rng)}{random_digits(1)}.example.{rng.choice(['com', 'net', 'org'])}",
        lambda: f"{word(rng)}{word(rng)}.{random_digits(2)}",
        lambda: f"/{word(rng)}/{word(rng)}_{random_digits(2)}.{rng.choice(['html', 'png', 'txt'])}",
        lambda: f"{word(rng)}-{random_digits(1)}.{random_digits(2)}.{random_digits(1)}-rc{random_digits(1)}",
        lambda: word(rng)
        + random_words(rng, 2, 4).title().replace(" ", "")
        + rng.choice(["", random_digits(2)]),
        lambda: random_words(rng, 2, 4).upper().replace(" ", "_")
        + f"_{random_digits(2)}",
        lambda: random_words(rng, 1, 1) + word(rng),
    )
    return rng.choice(generators)()
