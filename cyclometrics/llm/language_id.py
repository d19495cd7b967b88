"""Language identification with spans for mixed-language text.

Each word (a run of letters) is scored under every language by its letter
trigrams. The script that the word is written in narrows the candidates to the
languages that use it. A Viterbi pass over the words of a text, with a penalty
for every switch of language, then labels its spans.

The model is a table of fixed size for each language, learned from a bounded
sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.llm.common import packed, text_steps
from cyclometrics.llm.word_windows import mixed
from cyclometrics.sources.tables import read_table

#: First code points of script ranges. Letters below the first and in ranges named "" belong to no script.
SCRIPTS = [
    (0x41, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
    (0x700, ""), (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "Gurmukhi"), (0xA80, "Gujarati"), (0xB00, "Odia"),
    (0xB80, "Tamil"), (0xC00, "Telugu"), (0xC80, "Kannada"), (0xD00, "Malayalam"), (0xD80, "Sinhala"), (0xE00, "Thai"),
    (0xE80, "Lao"), (0xF00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x1380, ""), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3130, "Hangul"), (0x3190, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"),
    (0xD7B0, ""), (0xF900, "Han"), (0xFB00, ""), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, ""), (0x20000, "Han"), (0x32000, ""),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

#: Bytes of text whose words are labelled side by side.
BYTES_AT_ONCE = 2_000_000
#: Trigram counters for each language; script counters follow them.
BUCKETS = 1 << 16
#: About so many labelled rows are learned from, however many there are.
TRAINING_ROWS = 20_000
#: A language is a candidate for a script that at least this share of its training letters use.
LEAST_SHARE = 0.01
#: What a change of language must gain in log-likelihood.
SWITCH_PENALTY = 12.0
#: What a word costs a language that does not use its script.
WRONG_SCRIPT = -100.0


@dataclass
class Model:
    """Languages in alphabetical order, log-probabilities of trigrams and candidates of each script."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its lower-case letter (0 if it is no letter) and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            lower[c] = ord(chr(c).lower()[0])
    numbers = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    script = np.searchsorted([start for start, _ in SCRIPTS], np.arange(0x110000), side="right") - 1
    return lower, numbers[np.maximum(script, 0)].astype(np.uint8)


class Words:
    """The words of a step of texts: letter trigrams, word bounds and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lower, script = _letters()
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        rows = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        letter = np.concatenate([[0], lower[chars], [0]]).astype(np.uint64)
        begins = np.zeros(len(chars) + 1, bool)
        begins[rows] = True
        before = np.where(begins[:-1], 0, letter[:-2])
        after = np.where(begins[1:], 0, letter[2:])
        here = np.flatnonzero(letter[1:-1])
        gram = mixed((before[here] << np.uint64(42)) | (letter[1:-1][here] << np.uint64(21)) | after[here])
        self.grams = (gram % np.uint64(BUCKETS)).astype(np.int64)
        self.scripts = script[chars[here]]
        self.at = here
        self.starts = np.flatnonzero(before[here] == 0)
        self.ends = np.append(self.starts[1:], len(here))[: len(self.starts)]
        self.texts = np.searchsorted(here[self.starts], rows)
        self.rows = rows


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for row, end, data, offsets in text_steps(batch.column("text"), BYTES_AT_ONCE):
            words = Words(data, offsets)
            text = np.searchsorted(words.rows, words.at, side="right") - 1
            for language in set(languages[row:end]):
                own = (languages[row:end] == language)[text]
                total = counts.setdefault(language, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                total += np.bincount(np.concatenate([words.grams[own], BUCKETS + words.scripts[own].astype(np.int64)]), minlength=len(total))
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(used), pa.string()), "bucket": used, "n": total[used]})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from about ``rows`` rows of ``labelled`` (text, lang), chosen by a hash of the text; nulls are ignored."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, rows / max(labelled.count(), 1))
    some = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = some.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["bucket"].astype(int)] = found["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    used = scripts >= LEAST_SHARE * scripts.sum(axis=1, keepdims=True).clip(1)
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), used.T & (scripts.T > 0))


def label_words(scores: np.ndarray, texts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; ``texts`` holds each text's first word, and the number of words."""
    labels = np.zeros(len(scores), np.int64)
    order = np.argsort(-np.diff(texts), kind="stable")
    first, sizes = texts[:-1][order], np.diff(texts)[order]
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int64)
    best = np.zeros((len(first), scores.shape[1]))
    # Texts run side by side, longest first, so those still running are always the first ones.
    alive = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    for t, n in enumerate(alive.tolist()):
        at = first[:n] + t
        state = best[:n]
        if t:
            leader[at] = state.argmax(axis=1)
            top = state.max(axis=1, keepdims=True) - penalty
            switched[at] = top > state
            state = np.maximum(state, top)
        best[:n] = state + scores[at]
    now = best.argmax(axis=1)
    for t in range(len(alive) - 1, -1, -1):
        at = first[: alive[t]] + t
        labels[at] = own = now[: alive[t]]
        now[: alive[t]] = np.where(switched[at, own], leader[at], own)
    return labels


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])


def _identify(model: Model, penalty: float, carried: list[str]):
    names = np.array([*model.languages, "und"], object)

    def step(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        words, n = Words(data, offsets), len(offsets) - 1
        if not model.languages or not len(words.starts):
            none = pa.array([[]] * n, pa.list_(SPAN))
            return pa.array(["und"] * n), pa.array([0.0] * n), none
        scores = np.empty((len(words.starts), len(model.languages)))
        for i, own in enumerate(model.scores):
            scores[:, i] = np.add.reduceat(own[words.grams], words.starts)
        candidates = model.candidates[words.scripts[words.starts]]
        known = candidates.any(axis=1)
        scores = np.where(known[:, None], np.where(candidates, scores, scores + WRONG_SCRIPT), 0.0)
        labels = label_words(scores, words.texts, penalty)
        text = np.repeat(np.arange(n), np.diff(words.texts))
        letters = np.zeros((n, len(model.languages)))
        np.add.at(letters, (text, labels), words.ends - words.starts)
        total = letters.sum(axis=1)
        chosen = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
        new = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        last = np.append(new[1:], len(labels)) - 1
        base = words.rows[text[new]]
        starts, ends = words.at[words.starts[new]] - base, words.at[words.ends[last] - 1] + 1 - base
        spans = pa.StructArray.from_arrays([starts, ends, pa.array(names[labels[new]], pa.string())], fields=list(SPAN))
        cuts = pa.array(np.searchsorted(text[new], np.arange(n + 1)), pa.int32())
        return pa.array(names[chosen], pa.string()), pa.array(letters.max(axis=1) / total.clip(1)), pa.ListArray.from_arrays(cuts, spans)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_steps(batch.column("text"), BYTES_AT_ONCE):
                kept = [batch.column(c).slice(row, end - row) for c in carried]
                yield pa.RecordBatch.from_arrays([*kept, *step(data, offsets)], names=[*carried, "lang_pred", "score", "spans"])

    return run


def identify_languages(
    docs: DataFrame, model: Model, text_col: str = "text", penalty: float = SWITCH_PENALTY, keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default), the language of each whole text and its spans.

    ``lang_pred`` is the language of most letters and ``score`` their share;
    ties go to the language first in the alphabet. ``spans`` lists [start, end)
    code points and their language. A text that is null or has no letter, and
    every text if the model knows no language, is ``und`` with score 0 and no
    spans. Input columns named like added ones are replaced.
    """
    keep = docs.columns if keep is None else keep
    added = {"lang_pred": "string", "score": "double", "spans": "array<struct<start:bigint,end:bigint,lang:string>>"}
    # The text goes to the task once: beside the other columns, not also among them.
    others = [c for c in keep if c != text_col]
    carried = ["row", "text"] if text_col in keep and others else ["row"]
    own = packed(docs, others or keep, text=text_col)
    schema = T.StructType([*(own.schema[c] for c in carried), *T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in added.items()))])
    found = own.mapInArrow(_identify(model, penalty, carried), schema)
    kept = [F.col("text").alias(c) if c == text_col and others else F.col("row").getField(c).alias(c) for c in keep if c not in added]
    return found.select(*kept, *added)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure accuracy on: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
