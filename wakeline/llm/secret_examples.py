"""Synthetic training data for the secret tagger. Real secrets are rare and unlabelled, so random ones are injected."""

from __future__ import annotations

import random
import string
import uuid

from wakeline.llm.secret_features import SECRET_KEYWORDS

# Non-secret setting names, and templates for key-value assignments.
SETTING_NAMES = "author colour count date host id level mode name path port region size timeout url user version".split()
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    '"{}": "{}"',
    "{}='{}'",
    "--{} {}",
    "{} {}",
    "my {} is {}",
)

_ALPHANUMERIC = string.ascii_letters + string.digits


def inject_secret(text: str, rng: random.Random) -> tuple[str, int, int]:
    """Insert a random secret and a hard negative into ``text``, and return the new text and the secret's span."""
    words = text.split(" ")
    vocab = [word for word in words if word.isalpha()] or SETTING_NAMES
    name = rng.choice(["", "", f"{rng.choice(vocab).lower()}_"]) + rng.choice(
        SECRET_KEYWORDS
    )
    name = rng.choice([name, name, name.upper(), name.title()])
    # A password is only identifiable by the name it is assigned to; a generated key needs no context.
    is_password = rng.random() < 0.3
    secret = _random_password(vocab, rng) if is_password else _random_key(rng)
    phrase = (
        rng.choice(ASSIGNMENT_TEMPLATES).format(name, secret)
        if is_password or rng.random() < 0.6
        else secret
    )
    for snippet in (phrase, _random_hard_negative(vocab, rng)):
        words.insert(
            rng.randint(0, len(words)),
            rng.choice(["{}", "{}", "\n{}\n"]).format(snippet),
        )
    text = " ".join(words)
    start = text.index(phrase) + phrase.rindex(secret)
    return text, start, start + len(secret)


def _random_string(
    alphabet: str, min_length: int, max_length: int, rng: random.Random
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: random.Random) -> str:
    candidates = [
        _random_string(_ALPHANUMERIC, 20, 48, rng),
        _random_string(string.ascii_uppercase + string.digits, 20, 32, rng),
        _random_string("0123456789abcdef", 32, 64, rng),
        _random_string(_ALPHANUMERIC + "+/", 24, 64, rng),
        _random_string(_ALPHANUMERIC + "-_", 24, 64, rng),
        _random_string(string.ascii_lowercase, 2, 5, rng)
        + rng.choice("_-")
        + _random_string(_ALPHANUMERIC, 20, 40, rng),
        ".".join(_random_string(_ALPHANUMERIC, 12, 40, rng) for _ in range(3)),
    ]
    return rng.choice(candidates)


def _random_password(vocab: list[str], rng: random.Random) -> str:
    word_pair = (
        rng.choice(vocab) + rng.choice(["", "", "-", "_"]) + rng.choice(vocab).title()
    )
    candidates = [
        word_pair + _random_string(string.digits, 2, 4, rng),
        _random_string(_ALPHANUMERIC, 8, 16, rng),
    ]
    return rng.choice([*candidates, _random_string("0123456789abcdef", 12, 24, rng)])


def _random_hard_negative(vocab: list[str], rng: random.Random) -> str:
    word = rng.choice(vocab)
    other_word = rng.choice(vocab)
    randint = rng.randint
    candidates = [
        word,
        _random_string(string.digits, 1, 19, rng),
        ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
        f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:{randint(0, 59):02}:00Z",
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"https://{word}.example.org/{other_word}/{randint(1, 9999)}",
        f"{word}.{randint(1, 99)}@{other_word}{randint(1, 9)}.example.org",
        word
        + "".join(
            rng.choice([*vocab, *SETTING_NAMES]).title() for _ in range(randint(1, 4))
        ),
        f"{word}{randint(1, 512)}",
    ]
    value = rng.choice(candidates)
    prose = f"{rng.choice(SECRET_KEYWORDS)} {rng.choice(['', 'is '])}{word}"
    return rng.choice(
        [
            value,
            prose,
            *[rng.choice(ASSIGNMENT_TEMPLATES).format(rng.choice(SETTING_NAMES), value)]
            * 2,
        ]
    )
