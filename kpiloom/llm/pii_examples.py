"""Made-up examples of personal data in loose formats, and of text that only looks like it.

All names, addresses and numbers are drawn at random from a fixed seed, so a
model that learns from them is the same for every table.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

CUES = {
    "email": ["mail me:", "contact", "write to", "reach us:", "e-mail"],
    "ip": ["host", "server", "ip", "address"],
    "card": ["card", "visa", "credit card no.", "payment by", "karte", "tarjeta", "carte"],
    "phone": ["phone:", "call", "tel.", "mobile", "fax", "handy"],
}
ENDINGS = ["com", "org", "net", "de", "fr", "es", "io", "edu", "co.uk"]


def filled(draw: random.Random, pattern: str) -> str:
    """``pattern`` with a random digit for each ``#`` and one from 2 to 9 for each ``@``."""
    return "".join(draw.choice(string.digits) if c == "#" else draw.choice("23456789") if c == "@" else c for c in pattern)


def word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))


def with_check_digit(number: str, off: int = 0) -> str:
    """``number`` with its last digit set so that the card checksum holds, or is off by ``off``."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    total = sum(digits[2::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return number[:-1] + str((off - total) % 10)


def spelt_email(draw: random.Random) -> str:
    gap, (left, right) = draw.choice(["", " "]), draw.choice(["()", "[]"])
    name = word(draw) + draw.choice(["", "." + word(draw), filled(draw, "##")])
    dot = draw.choice([".", f"{gap}{left}dot{right}{gap}"])
    return f"{name}{gap}{left}at{right}{gap}{word(draw)}{dot}{draw.choice(ENDINGS).replace('.', dot)}"


def bracketed_at(draw: random.Random) -> str:
    return f"{word(draw)} {draw.choice(['(at)', '[at]'])} {word(draw)}.{draw.choice([str.capitalize, str])(word(draw) + word(draw))}"


def long_address(draw: random.Random) -> str:
    groups = [f"{draw.getrandbits(draw.choice([16, 16, 16, 8])):x}" for _ in range(7)]
    return ":".join([draw.choice(["2001", "2a02", "fe80", "fd00"]), *groups])


def colon_list(draw: random.Random) -> str:
    if draw.random() < 0.6:
        return ":".join(f"{draw.getrandbits(8):02x}" for _ in range(8))
    return ":".join(str(draw.randint(0, 60)) for _ in range(8))


def loose_card(draw: random.Random, off: int = 0) -> str:
    pattern = draw.choice(["4### #### #### ####", "5### #### #### ####", "37## ###### #####", "34## ###### #####", "36## ###### ####"])
    number = filled(draw, pattern).replace(" ", draw.choice(["", " ", "-", ".", "  "]))
    return with_check_digit(number, off)


def failed_card(draw: random.Random) -> str:
    if draw.random() < 0.5:
        return with_check_digit(filled(draw, "#" * 16), draw.randint(1, 9))
    return loose_card(draw, draw.randint(1, 9))


def local_phone(draw: random.Random) -> str:
    return filled(draw, draw.choice(["(@##) @##-####", "(@##) @## ####", "@##-@##-####", "@##.@##.####", "(0@#) #### ####"]))


def announced_phone(draw: random.Random) -> str:
    return filled(draw, draw.choice(["0@# #### ####", "0@### ######", "0@##/#######", "0@########", "@##@######", "@## @## ####"]))


def plain_number(draw: random.Random) -> str:
    return filled(draw, draw.choice([
        "@" + "#" * draw.randint(6, 14), "@#.###.###", "@ ### ###", "@## ### ###", "978-#-##-######-#", "3.########", "1#.##.#.####",
        "17##########", "1990-199#",
    ]))


def date(draw: random.Random) -> str:
    y, m, d, h = draw.randint(1950, 2040), draw.randint(1, 12), draw.randint(1, 28), draw.randint(0, 23)
    return draw.choice([f"{y}-{m:02}-{d:02}", f"{d:02}.{m:02}.{y}", f"{m:02}/{d:02}/{y}", f"{y}-{m:02}-{d:02} {h:02}", f"{y}{m:02}{d:02}{h:02}0000"])


# Per kind of text: what it is (None: nothing personal), how it is made, and how often a cue of which kind precedes it.
MAKERS: list[tuple[str | None, Callable[[random.Random], str], str, float]] = [
    ("email", spelt_email, "email", 0.5),
    (None, bracketed_at, "email", 0.2),
    ("ip", long_address, "ip", 0.5),
    (None, colon_list, "ip", 0.3),
    ("card", loose_card, "card", 0.6),
    (None, failed_card, "card", 0.4),
    ("phone", local_phone, "phone", 0.5),
    ("phone", announced_phone, "phone", 1.0),
    (None, plain_number, "phone", 0.0),
    (None, date, "phone", 0.4),
]


def examples(each: int = 300, seed: int = 42) -> Iterator[tuple[str | None, str, int, int]]:
    """``each`` texts of every sort as (kind or None, text, start, end)."""
    draw = random.Random(seed)
    for kind, make, cue, share in MAKERS:
        for _ in range(each):
            before = [word(draw) for _ in range(draw.randint(0, 8))]
            if draw.random() < share:
                before.append(draw.choice(CUES[cue]))
            elif before:
                before[-1] += draw.choice(["", "", ".", ",", "$$$", ":"])
            start = " ".join([*before, ""])
            span = make(draw)
            after = draw.choice([" ", ", ", ". ", "\n", "$$$ "]) + " ".join(word(draw) for _ in range(draw.randint(0, 6)))
            yield kind, start + span + after, len(start), len(start) + len(span)
