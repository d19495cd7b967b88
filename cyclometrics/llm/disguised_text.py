"""Reading disguised words: look-alike symbols, spaced-out letters and stretched letters.

A disguised stretch of text is seen as what a noisy channel made of plain
text. Every symbol becomes a step of a lattice: ``1`` may stand for itself,
``i`` or ``l``; a separator between single letters may be dropped; a repeated
letter may be meant once or twice. A Viterbi pass finds the path that a
character language model, counted over the whole corpus, finds likeliest.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.llm.common import column

#: Symbols and the letters that they stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il"}
#: Log-probability that the writer replaced a letter, spaced letters out, stretched a letter, or merely doubled it.
REPLACED, SPACED, STRETCHED, DOUBLED = -1.0, -0.5, -0.5, -3.0

#: Symbols of the language model: 0 between words, 1-26 a to z, 27 another letter, 28 a digit or look-alike.
SYMBOL_BITS = 5
OTHER_LETTER, LOOKALIKE = 27, 28
#: The model predicts a symbol from the three before it.
ORDER = 4
CONTEXT = (1 << SYMBOL_BITS * (ORDER - 1)) - 1
#: How much a shorter context weighs against counts of the longer one.
SMOOTHING = 4.0
#: Letters of text that are counted together.
COUNTED_TOGETHER = 1_000_000

_SIGN = r"[^\W_]|[@$!|]"
_SEPARATORS = r"[ .\-_*]{1,2}"
#: Single signs with separators between them, or a run of signs with a letter and with either a look-alike or a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<![\w@$!|])(?:(?:{_SIGN})(?:{_SEPARATORS}(?:{_SIGN})){{2,}}(?![\w@$|])"
    rf"|(?=[\d@$!|]*[^\W\d_])(?=[^\W\d_]*(?:[\d@$|]|!+[^\W_])|(?:[^\W_])*?([^\W\d_])\1\1)(?:{_SIGN})*[\w@$|])"
)


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The language model's symbol of every code point; accents and case don't count."""
    symbols = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            plain = unicodedata.normalize("NFKD", chr(c))[0].lower()
            symbols[c] = ord(plain) - 96 if "a" <= plain <= "z" else OTHER_LETTER
    symbols[[ord(c) for c in "0123456789@$!|"]] = LOOKALIKE
    return symbols


def _joined(texts: Iterable[str | None]) -> Iterator[str]:
    """Whole texts with a line feed before and after each, joined to about COUNTED_TOGETHER letters or one text."""
    held, size = ["\n"], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= COUNTED_TOGETHER:
            yield "\n".join([*held, ""])
            held, size = ["\n"], 0
    yield "\n".join([*held, ""])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols, total = _symbols(), np.zeros(1 << SYMBOL_BITS * ORDER, np.int64)
    for batch in batches:
        for text in _joined(t.as_py() for t in batch.column("text")):
            found = symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
            found = found[(found > 0) | (np.roll(found, 1) > 0)]
            found = np.concatenate([np.zeros(ORDER - 1, np.uint8), found])
            for start in range(0, len(found) - ORDER + 1, COUNTED_TOGETHER):
                run = found[start : start + COUNTED_TOGETHER + ORDER - 1].astype(np.int32)
                size = len(run) - ORDER + 1
                grams = sum(run[i : i + size] << SYMBOL_BITS * (ORDER - 1 - i) for i in range(ORDER))
                total += np.bincount(grams, minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"gram": used, "n": total[used]})


def character_model(docs: DataFrame, text_col: str = "text") -> array:
    """Log-probability of every run of four symbols' last one, from counts over all texts.

    Runs are counted in each task and added up by Spark; their number is
    bounded by the alphabet (about a million), not by the corpus.
    """
    texts = docs.select(column(text_col).alias("text"))
    found = texts.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SYMBOL_BITS * ORDER)
    counts[found["gram"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    width = 1 << SYMBOL_BITS
    likely = np.full(width, 1 / width)
    for n in range(1, ORDER + 1):
        seen = counts.reshape(-1, width**n).sum(axis=0).reshape(-1, width)
        shorter = np.tile(likely.reshape(-1, width), (len(seen) // max(len(likely) // width, 1), 1))
        likely = ((seen + SMOOTHING * shorter) / (seen.sum(axis=1, keepdims=True) + SMOOTHING)).ravel()
    return array("f", np.log(likely).astype(np.float32).tobytes())


def lattice(stretch: str) -> list[list[tuple[str, float]]]:
    """What each sign of a disguised stretch may stand for, with the log-probability of the disguise."""
    steps = []
    spaced = re.fullmatch(rf"(?:{_SIGN})(?:{_SEPARATORS}(?:{_SIGN}))+", stretch) is not None
    for sign, run in groupby(stretch):
        n = len(list(run))
        if spaced and not sign.isalnum() and sign not in LOOKALIKES:
            steps.append([(sign * n, 0.0), ("", SPACED)])
            continue
        once = [(sign, 0.0), *((letter, REPLACED) for letter in LOOKALIKES.get(sign, ""))]
        if n == 1 or sign.isdigit():
            steps.extend([once] * n)
        else:
            twice, single = (0.0, DOUBLED) if n == 2 else (STRETCHED, STRETCHED)
            steps.append([(letter * 2, cost + twice) for letter, cost in once] + [(letter, cost + single) for letter, cost in once])
    return steps


def likeliest(steps: list[list[tuple[str, float]]], model: array) -> str:
    """The text of the lattice's best path under the character model; ties go to the reading listed first."""
    symbols = _symbols()
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for options in [*steps, [("\n", 0.0)]]:
        read = [(text, cost, [int(symbols[ord(c)]) for c in text]) for text, cost in options]
        step: dict[int, tuple[float, tuple | None]] = {}
        for before, (score, path) in paths.items():
            for text, cost, codes in read:
                context, value = before, score + cost
                for code in codes:
                    if code or context & 31:
                        gram = context << SYMBOL_BITS | code
                        value += model[gram]
                        context = gram & CONTEXT
                if context not in step or value > step[context][0]:
                    step[context] = (value, (path, text))
        paths = step
    _, path = max(paths.values(), key=lambda found: found[0])
    letters = []
    while path:
        path, text = path
        letters.append(text)
    return "".join(reversed(letters[1:]))


def restorer(model: array) -> Callable[[str], str]:
    """A function that puts a text in lower case and its disguised stretches in plain letters."""
    plain = lru_cache(maxsize=1 << 16)(lambda stretch: likeliest(lattice(stretch), model))
    return lambda text: DISGUISED.sub(lambda found: plain(found[0]), text.lower())
