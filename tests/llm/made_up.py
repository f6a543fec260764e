"""Synthetic texts for the tests."""

import random

LONG_TEXT = " ".join(f"Word{i % 977} of line {i}.\n" for i in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "Twice the same. Twice the same.",
    "Twice the same. Twice the same.",
    "  padded  and   spaced ",
    "no break wide\x1cseparator\x85next",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ﬁ",
    "😀 𝔘 日本語のテキスト。 \x00 ﻿ �",
    "a\r\nb\n\n\nc\n",
    "x" * 3000,
]


def generate_prose(
    seed: int,
    word_count: int,
    syllables: str = "ka lo mi ne su ta ri po ve du",
    common: str = "a ni ko",
) -> str:
    """Generate sentences in a synthetic language, drawing about a third of the words from ``common``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(common.split())
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables.split(), k=3))
        )

    words = [generate_word() for _ in range(word_count)]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    )


def replace_random_words(text: str, seed: int, edit_count: int) -> str:
    """Replace ``edit_count`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), edit_count):
        words[i] = f"edit{seed}-{i}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split UTF-8 encoded text on ASCII whitespace, optionally lowercasing ASCII letters."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()
