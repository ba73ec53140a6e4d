"""Synthetic training data for the PII tagger, for use when no labelled dataset is available.

All names, addresses, numbers and secrets are randomly generated. The surrounding words are random letters too, so the
tagger learns word shapes and cue words without overfitting to a particular corpus.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from weirflow.session import create_literal_df

SPANS_TYPE = "array<struct<kind string, start bigint, end bigint>>"

# Phrase templates for each PII kind, with {} as the placeholder for the value.
_PHRASE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "contact {}",
        ),
        *(
            "signed {}",
            "Regards, {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
            "Señor {}",
            "Señora {}",
        ),
    ),
    "address": ("{}", "lives at {}", "Address: {}", "send it to {}"),
    "local_phone": ("{}", "call {}", "Phone: {}", "Tel. {}"),
    "national_id": ("{}", "SSN {}", "social security number {}"),
    "birth_date": (
        "born {}",
        "born on {}",
        "date of birth: {}",
        "DOB {}",
        "geboren am {}",
    ),
    "secret": (
        "password={}",
        "password: {}",
        'token = "{}"',
        "api_key={}",
        'secret: "{}"',
        "Bearer {}",
    ),
}

# Format codes: 9 is a digit, A an uppercase letter, x a hex digit, K an uppercase letter or digit, k any letter or
# digit, and W a capitalized word. Text in square brackets is literal.
_VALUE_FORMATS = {
    "name": ("W", "W W", "W W", "W W-W"),
    "address": tuple(
        f"{n} W [{suffix}]"
        for n in ("9", "99", "999")
        for suffix in ("Street", "Road", "Avenue", "Lane")
    ),
    "local_phone": ("999-999-9999", "999.999.9999"),
    "national_id": ("999-99-9999",),
    "birth_date": ("99/99/9999", "9999-99-99", "99.99.9999"),
    "secret": ("x" * 16, "x" * 24, "x" * 40, "k" * 9 + "9", "k" * 19 + "9", "k" * 32),
}
_ACCESS_KEY_FORMAT = "AAAA" + "K" * 15 + "9"

# Hard negatives: formats that resemble PII but should not be tagged.
_NON_PII_FORMATS = (
    *(
        "W",
        "W W",
        "W W W",
        "W W W W W W W W W W W W",
        "W. W",
        "W. W. W. W. W. W. W",
        "W, W",
        "W W, W 9.9",
    ),
    *(
        "AAA AAAAAA",
        "A" * 12,
        "A" * 20,
        "A" * 32,
        "AA AA-AA 9.9",
        "A9",
        "AAA9",
        "99 W",
        "9999 W W",
    ),
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9" * 10,
        "9" * 16,
        "9.99",
        "9.9.9",
        "9999-9999",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "999.999.9.99",
        "99.999.999.999",
        "99.99.99.999",
    ),
    *(
        "[the name of]",
        "[contact us]",
        "[dear friends]",
        "[born in] W",
        "[on] W",
        "[is] W",
        "[at] W",
        "[to] W",
    ),
    *(
        "[is] W W",
        "[is] W. W",
        "[is]. W",
        "[is], W",
        "[this is] W",
        "[on] 9999-99-99",
        "[on] 99/99/9999",
    ),
    *(
        "[the password is wrong]",
        "[a token of]",
        "[a secret place]",
        "[the street]",
        "[the road]",
    ),
)
# Stop words from the templates. They also appear in filler text, since on their own they do not indicate PII.
_STOP_WORDS = ("am", "at", "is", "it", "my", "of", "on", "to")
_ALPHABETS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "x": string.hexdigits[:16],
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}


def generate_examples(
    spark: SparkSession, rows: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` with labelled PII ``spans``. About half are negative examples with no spans."""
    rng = random.Random(seed)
    return create_literal_df(
        spark,
        [_generate_example(rng) for _ in range(rows)],
        f"text string, spans {SPANS_TYPE}",
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    prefix = _generate_filler(rng)
    suffix = rng.choice(("", "", ".", ",")) + " " + _generate_filler(rng)
    if rng.random() < 0.5:
        return prefix + _generate_value(rng, rng.choice(_NON_PII_FORMATS)) + suffix, []
    kind = rng.choices(
        list(_PHRASE_TEMPLATES),
        [len(templates) for templates in _PHRASE_TEMPLATES.values()],
    )[0]
    template = rng.choice(_PHRASE_TEMPLATES[kind])
    value_format = rng.choice(_VALUE_FORMATS[kind])
    if kind == "secret" and rng.random() < 0.3:
        template, value_format = "{}", _ACCESS_KEY_FORMAT
    value = _generate_value(rng, value_format)
    start = len(prefix) + template.index("{")
    return prefix + template.format(value) + suffix, [(kind, start, start + len(value))]


def _generate_value(rng: random.Random, value_format: str) -> str:
    parts, in_literal = [], False
    for char in value_format:
        if char in "[]":
            in_literal = char == "["
        elif in_literal:
            parts.append(char)
        else:
            parts.append(
                _generate_word(rng).capitalize()
                if char == "W"
                else rng.choice(_ALPHABETS.get(char, char))
            )
    return "".join(parts)


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=2 + min(int(rng.expovariate(0.2)), 32))
    )


def _generate_filler(rng: random.Random) -> str:
    """Generate up to five filler words, cased as prose or occasionally as a title. Each separator ends in a space."""
    case_weights = (8, 2, 1) if rng.random() < 0.85 else (0, 1, 0)
    case_fns = rng.choices(
        (str.lower, str.capitalize, str.upper), case_weights, k=rng.randrange(6)
    )
    separators = rng.choices(
        (" ", ", ", ". ", rng.choice(string.punctuation) + " "),
        (14, 2, 3, 2),
        k=len(case_fns),
    )
    words = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else _generate_word(rng)
        for _ in case_fns
    ]
    return "".join(
        case_fn(word) + sep
        for case_fn, word, sep in zip(case_fns, words, separators, strict=True)
    )
