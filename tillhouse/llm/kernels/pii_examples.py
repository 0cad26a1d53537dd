"""Synthetic examples for teams without labelled data: PII values and hard negatives embedded in ordinary text.

All values are randomly generated; none comes from a real person's data.
"""

import random
import re
import string
from collections.abc import Sequence

from tillhouse.llm.kernels.checksums import iban_remainder, passes_luhn
from tillhouse.llm.kernels.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_TYPES,
    NON_PII_KEYWORDS,
    Span,
)

# Value templates. Placeholders: # = digit, N = 2-9, K = 3-6, X = hex digit, C = uppercase letter,
# W = word, B = 0-255, Y = year, M = month. Check digits are computed after substitution.
FORMATS = {
    "email": (
        "W@W.com",
        "W.W##@W.W.org",
        "Wé@W.fr",
        "W @ W.net",
        "W [at] W [dot] com",
        "W(at)W.de",
        "W at W dot org",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2XXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX",
        "2XXX:XXX::XXXX",
    ),
    "card": (
        *(
            "K###############",
            "K##############",
            "K### #### #### ####",
            "K###-####-####-####",
        ),
        *("K###.####.####.####", "3### ###### #####"),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+1 (###) ###-####",
        ),
        *(
            "+## ## #### ####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0### ######",
            "0###/#######",
            "+###########",
        ),
    ),
    "ssn": ("1##-N#-N###", "K##-#N-##N#", "0N#-N#-###N", "2##-1#-#N##", "7##-N#-N###"),
    "iban": (
        *(
            "DE00##################",
            "DE00 #### #### #### #### ##",
            "IE00 CCCC #### #### #### ##",
        ),
        *(
            "ES00 #### #### #### #### ####",
            "FR00 #### #### #### #### #### ###",
            "LV00CCCC#############",
        ),
    ),
}
# These formats count as PII only when preceded by a context keyword.
BARE_FORMATS = {
    "phone": ("N##N######", "N## ### ###", "N##-####", "0##########"),
    "ssn": ("1##N#N###", "4##N#N###"),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "Y-M-M",
        "M/M/Y",
        "M.M.Y",
        "Y-M-M M:M:M",
        "Y-Y",
        "Y Y Y",
        "YMM",
        "(Y) ###-###",
        "M:M:M",
    ),
    *(
        "#.##.#",
        "#.#.####.###",
        "3##.N##.9##.#",
        "W@#.#.#",
        "W at W.W",
        "W at #.##",
        "W @ #.##",
    ),
    *(
        "N.###.###",
        "N# ### ###",
        "N###.###",
        "##.######",
        "0.############",
        "B B B B B B",
        "#.## #.## #.##",
    ),
    *(
        "978-#-####-####-#",
        "978##########",
        "#####-####",
        "CC-#######",
        "CC##CCCC##########",
    ),
    *("#" * 12, "#" * 16, "#" * 22, "#### #### #### ####", "CCCC#######CC##C#CCC"),
    *("X" * 16, "X" * 40, "XX:XX:XX:XX:XX:XX", "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX"),
    *(template for templates in BARE_FORMATS.values() for template in templates),
)
# Common suffixes (card expiry dates and IP ports), and numbers that may appear near any value.
_SUFFIX_FORMATS = {
    "card": ("", "", "", " M/##", " M/Y ###"),
    "ip": ("", "", "", ":####"),
}
_ADJACENT_VALUE_FORMATS = ("M/##", "###", "Y", "B.B.B.B", "#" * 16)
_CONTEXT_WORDS = 8


def generate_synthetic_example(
    seed: int, corpus_words: Sequence[str]
) -> tuple[str, list[Span]]:
    """Return a short text containing one value, and its span if it is PII. Context is sampled from `corpus_words`."""
    rng = random.Random(seed)
    kind = rng.choice((*PII_TYPES, "phone")) if rng.random() < 0.5 else None
    keyword = (
        rng.choice(CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS)
        if rng.random() < 0.4
        else ""
    )
    templates = (
        FORMATS[kind] + (BARE_FORMATS.get(kind, ()) if keyword else ())
        if kind
        else HARD_NEGATIVE_FORMATS
    )
    value = _with_checksum(kind, _fill_template(rng.choice(templates), rng))

    def sample_context() -> str:
        start = rng.randrange(len(corpus_words) + 1)
        words = [
            *corpus_words[start : start + rng.randint(0, _CONTEXT_WORDS)],
            *sample_adjacent_value().split(),
        ]
        return " ".join(rng.sample(words, len(words)))

    def sample_adjacent_value() -> str:
        return (
            _fill_template(rng.choice(_ADJACENT_VALUE_FORMATS), rng) + " "
            if rng.random() < 0.2
            else ""
        )

    prefix = (
        keyword + rng.choice((" ", ": ", " is ", " no. "))
        if keyword
        else sample_adjacent_value()
    )
    punctuation = rng.choice(("", "", "", ".", ",", "!", ")"))
    suffix = (
        _fill_template(rng.choice(_SUFFIX_FORMATS.get(kind, ("",))), rng) + punctuation
    )
    before = f"{sample_context()} {prefix}".lstrip()
    after = f"{suffix} {sample_adjacent_value()}{sample_context()}".rstrip()
    return before + value + after, (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "K": lambda: rng.choice("3456"),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "C": lambda: rng.choice(string.ascii_uppercase),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "B": lambda: str(rng.randint(0, 255)),
        "Y": lambda: str(rng.randint(1900, 2040)),
        "M": lambda: f"{rng.randint(1, 12):02d}",
    }
    return re.sub(
        f"[{''.join(generators)}]", lambda match: generators[match[0]](), template
    )


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(re.sub(r"\D", "", number))
        )
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
