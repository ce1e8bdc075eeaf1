"""Synthetic PII and hard negatives for training the tagger on additional formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_lowercase

from starmart.llm.tagger_training import TrainingExample

# Template placeholders: # is a digit, % a number up to 255, ~ a name and ^ a hex digit.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~##@~.~.org",
        "~_~@~#.net",
        "~ [at] ~ [dot] com",
        "~.~[at]~[dot]org",
        "~(at)~.com",
        "~## (at) ~ (dot) net",
        "~.~ @ ~.com",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%", "%.%.%[.]%", "%(.)%(.)%(.)%"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
    ),
    None: (
        "####-##-##",
        "####-##-## ##:##:##",
        "##.##.####",
        "##/##/####",
        "####-####",
        "(####)",
        "#.%.#",
        "#.#",
        "%",
        "% % % % %",
        "######",
        "$#,###.##",
        "###,###,###",
        "@~",
        "~ at ~",
        "www.~.com",
        "~ [%]",
        "~ (~)",
        "^" * 32,
    ),
}
CONTEXT_WORDS = 8


def generate_synthetic_examples(
    clean_texts: Iterable[str], count: int, seed: int = 0
) -> Iterator[TrainingExample]:
    """Yield ``count`` examples, each a synthetic value surrounded by a few words of context."""
    rng = Random(seed)
    words = " ".join(clean_texts).split(" ")
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "%": lambda: str(rng.randrange(rng.choice((20, 256)))),
        "~": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
        "^": lambda: f"{rng.randrange(16):x}",
    }
    words += [
        generators["~"]() + rng.choice(("", "", "", ",", ".")) for _ in range(count)
    ]
    for _ in range(count):
        kind = rng.choice([*PII_TEMPLATES, None])
        value = re.sub(
            "[#%~^]",
            lambda match: generators[match[0]](),
            rng.choice(PII_TEMPLATES[kind]),
        )
        pos = rng.randrange(len(words))
        opening, closing = rng.choice(_DELIMITER_PAIRS)
        prefix = " ".join(words[max(0, pos - CONTEXT_WORDS) : pos]) + opening
        text = prefix + value + closing + " ".join(words[pos : pos + CONTEXT_WORDS])
        yield TrainingExample(
            text, [(len(prefix), len(prefix) + len(value), kind)] if kind else []
        )


_DELIMITER_PAIRS = (
    *[(" ", " ")] * 4,
    (" ", ". "),
    (" ", ", "),
    (" ", ".\n"),
    (": ", "\n"),
    ("\n\n", " "),
    (" ", "\n\n\n"),
    (' "', '" '),
)
