"""Licence notices in texts.

One Aho-Corasick pass over a text's words finds notice phrases and identifier
tags. The expression behind a tag, such as ``MIT OR (Apache-2.0 AND Zlib)``, is
read with a shunting-yard parser and adds the licences it names.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, functions as F

# Short names that are counted, by the words of the phrase.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording typical of a licence's notice or text.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"

# Families that allow closed derived works.
PERMISSIVE = {"apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense", "zlib"}

# Licence families by the beginning of their identifier, the longest first. Other words after a tag name no licence.
FAMILIES = [
    "licenseref-", "postgresql", "unlicense", "artistic", "apache", "python", "cc-by", "wtfpl", "agpl", "cddl", "eupl",
    "lgpl", "0bsd", "zlib", "bsd", "bsl", "cc0", "epl", "gpl", "isc", "mit", "mpl", "ofl",
]

EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n*\"'<>]+)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


@lru_cache(maxsize=1)
def phrases() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase in [*NAMED, *NOTICES, TAG]:
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


def family(identifier: str) -> str | None:
    """The licence family of an identifier; a licence of one's own is its whole name, and an unknown word none."""
    name = identifier.lower().rstrip("+")
    found = next((f for f in FAMILIES if name.startswith(f)), None)
    return name if found == "licenseref-" else found


def postfix(expression: str) -> list[str]:
    """The expression in postfix order; stops where it ceases to be one.

    ``with`` binds tighter than ``and``, which binds tighter than ``or``.
    """
    output, waiting, operand_next = [], [], True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if (word in BINDING or token == ")") == operand_next:
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif family(token) is None and waiting[-1:] != ["with"]:
            break
        else:
            output.append(token)
            operand_next = False
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[frozenset[str], bool]:
    """The licence families an expression names, and whether permissive ones alone can satisfy it.

    ``or`` offers a choice, ``and`` needs both sides, and an exception named
    after ``with`` changes nothing. An operator without its right side is left
    out; an expression without a licence names none and is not permissive.
    """
    stack: list[tuple[frozenset[str], bool]] = []
    for token in postfix(expression):
        if token not in BINDING:
            stack.append((frozenset([family(token)]), family(token) in PERMISSIVE))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                free = any if token == "or" else all
                stack.append((left[0] | right[0], free((left[1], right[1]))))
    return stack[-1] if stack else (frozenset(), False)


def scan(text: str | None) -> tuple:
    """Word count; places of the named phrases, their first and last; their labels, all labels; score; permissive."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, named, every, tagged = [], set(), set(), False
    for end, phrase in phrases().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        every.add(NAMED.get(phrase) or NOTICES[phrase])
        if phrase in NAMED:
            named.add(NAMED[phrase])
            starts.append(end - len(phrase))
    places, counted, blanks = [], 0, 0
    for start in sorted(starts):
        # Each count goes on from the last one.
        blanks += line.count(" ", counted, start)
        counted = start
        places.append(blanks - 1)
    found = [evaluate(m[1]) for m in EXPRESSION.finditer(text)] if tagged else []
    named_in_tags = frozenset().union(*(families for families, _ in found))
    every |= named_in_tags
    score = 1.0 if named_in_tags else 1 - 0.5 ** (len(places) + len(every - named))
    permissive = all(free for _, free in found) and every - named_in_tags <= PERMISSIVE if every else None
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(named)), ",".join(sorted(every)), score, permissive


def find_licenses() -> Column:
    """A struct for the column ``text``.

    ``n_words``; ``n_base``, the places where a named licence stands, with
    ``first_word`` and ``last_word`` of those (null without one); their labels
    in ``base_labels``; ``labels`` with those from notices and tags too; and
    ``score``, how sure it is that the text carries a notice: 1 with a readable
    tag, else halfway nearer to 1 with every further sign; and ``permissive``,
    whether all its notices allow closed derived works (null without any).
    Null texts count as empty.
    """

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, permissive boolean"
    )
    def find(texts: pd.Series) -> pd.DataFrame:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
        found = pd.DataFrame([scan(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return find("text")
