"""Synthetic test documents. Any personal data in them is fictitious."""

import random
import re

import pyarrow as pa
from hypothesis import strategies

from adloom.llm.batches import Ragged

# Column names after the third deliberately collide with the operators' output and intermediate columns.
DOCUMENTS_SCHEMA = """doc_id long, text string, lang string, n_chars long, kept string, score string, row string,
    key string, bits string, spans string, _salt string, `a.b` string"""
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing".split(),
    "de": "sch ein ung keit ver ge ber ch ü ß tz".split(),
    "fr": "eau oi é è ment aux ier ou elle ç que".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "A b",
    "12 34 !!",
    "it's  'll   <|endoftext|> x<|endoftext|>\n\n\n",
    "naïve    x　\n中文。\n\U0001f600 \x00 \x1c \u0085 y",
    "same line\nsame line\r\n\n \nsame line\n#*$%&|<> same line",
    "one two three " * 40,
    "x" * 40_000,
    " " * 20_000 + "end",
]

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [
            *"aAb1 \n\t'.!#é中😀  \u0085\x1c",
            "'s",
            "  ",
            "the",
            " the",
            "\r\n",
            "<|endoftext|>",
        ]
    ),
    max_size=60,
).map("".join)


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> tuple:
    return (
        doc_id,
        text,
        lang,
        None if text is None else len(text),
        *["extra"] * 7,
        None,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a reused ID, and nulls in every column."""
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        make_document(100, generate_text(1, 30_000)),
        make_document(101, generate_text(2), None),
        make_document(None, generate_text(3)),
    ]
    return [
        *rows,
        *[make_document(102, generate_text(4))] * 2,
        make_document(102, generate_text(5)),
        (None,) * 12,
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall("[^ \t-\r]+", normalized)


def make_text_batch(texts: list[str]) -> Ragged:
    return Ragged.of_arrow(pa.array(texts, pa.string()))
