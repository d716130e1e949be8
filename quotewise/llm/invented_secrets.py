"""Invented secrets, and harmless look-alikes, as training examples for a tagger.

Nothing here is or was a real credential: every string is drawn at random.
"""

from __future__ import annotations

import string
from random import Random

MIXED = string.ascii_letters + string.digits
SMALL = string.ascii_lowercase + string.digits


def drawn(rng: Random, signs: str, low: int, high: int) -> str:
    return "".join(rng.choices(signs, k=rng.randint(low, high)))


def plain_word(rng: Random) -> str:
    """A pronounceable word of no language."""
    return "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(1, 5)))


def invented_secret(rng: Random) -> tuple[list[str], int]:
    """The words of a phrase that ends in a secret of a random kind, and how many of them come before it."""
    name, host = plain_word(rng), f"{plain_word(rng)}.{rng.choice(['com', 'net', 'io'])}"
    kinds = [
        ["Authorization:", "Bearer", drawn(rng, MIXED + "-_", 24, 60)],
        [f"{rng.choice(['postgres', 'mysql', 'amqp', 'https'])}://{name}:{drawn(rng, MIXED, 8, 20)}@{host}/{name}"],
        [f"{drawn(rng, string.ascii_lowercase, 2, 4)}_{drawn(rng, MIXED, 20, 40)}"],
        [rng.choice(["pwd", "passphrase", "credential", "login"]), drawn(rng, MIXED + "!#$%&*", 10, 24)],
        ["private", "key", drawn(rng, MIXED + "+/", 40, 80) + "="],
        [drawn(rng, SMALL, 24, 40)],
        [drawn(rng, MIXED, 20, 48)],
    ]
    words = rng.choice(kinds)
    return words, len(words) - 1


def look_alike(rng: Random) -> str:
    """A word with signs, digits or capitals that is no secret."""
    a, b, host = plain_word(rng), plain_word(rng), f"{plain_word(rng)}.{rng.choice(['com', 'org', 'de'])}"
    return rng.choice([
        f"{a}.{b}@{host}", f"{a}.{rng.randint(1, 99)}@{b}{rng.randint(1, 9)}.{host}", f"https://{host}/{a}/{b}-{rng.randint(1, 9999)}", f"www.{host}",
        f"/{a}/{b}/{plain_word(rng)}.txt", f"{a}_{b}_{plain_word(rng)}", a + b.title() + plain_word(rng).title(),
        f"{a}-{b}-{plain_word(rng)}", f"{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T10:{rng.randint(10, 59)}:00",
        f"+{rng.randint(1, 99)}-{rng.randint(100, 999)}-{rng.randint(1000000, 9999999)}", f"{rng.randint(10**7, 10**15)}",
        f"{rng.randint(1, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(1, 255)}",
        f"{a.upper()}-{rng.randint(1000, 99999)}-{rng.randint(10, 99)}", f"{a * 4}", "=" * rng.randint(8, 60), f"({a}/{b})",
    ])
