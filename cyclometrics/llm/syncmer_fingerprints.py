"""Document fingerprints from closed syncmers.

Every word ends one run of ``RUN`` words; at a text's start, blanks fill the
run. A run is an anchor if its smallest pair of neighbouring words (by hash)
is the first or the last one. That depends on the run's own words alone, so
two texts that share a passage share its anchors, wherever the passage
stands. The last run of a text is always an anchor.

A fingerprint holds all anchors in text order, each as one number: a hash of
its words, and how many words it stands after the anchor before it. Anchors
of two texts match if both agree, so a match means the same words at the same
distance from the anchor before.

Letters of scripts without spaces are words of their own, and so are those of
words with more than ``LONGEST`` letters. Every text is read in this one way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclometrics.llm.array_columns import let, positions
from cyclometrics.llm.common import spaced_letters

#: Words in a run, and pairs of neighbouring words in it.
RUN = 6
PAIRS = RUN - 1
#: A word with more letters than this is read letter by letter.
LONGEST = 40
#: Low bits of an anchor's number that hold its distance, at most RUN; the other 28 of 32 hold the hash.
DISTANCE_BITS = 4


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    found = F.array_remove(F.split(spaced_letters(text), r"\s+"), "")
    cut = F.flatten(F.transform(found, lambda w: F.when(F.char_length(w) > LONGEST, F.split(w, "")).otherwise(F.array(w))))
    # Most texts have no such word, and cutting would only copy them.
    return F.when(text.rlike(rf"\S{{{LONGEST + 1}}}"), cut).otherwise(found)


def _pairs(units: Column) -> Column:
    """Hashes of neighbouring words; the last word has no neighbour, and its entry belongs to no run."""
    return let(units, lambda w: F.transform(w, lambda own, i: F.xxhash64(own, F.get(w, i + 1))))


def _anchored(pairs: Column) -> Column:
    """Positions of the words that end an anchor."""
    last_word = F.size(pairs) - RUN

    def closed(i: Column) -> Column:
        first, *inner, last = (F.get(pairs, i + k) for k in range(PAIRS))
        return (F.least(first, last) <= F.least(*inner)) | (i == last_word)

    return F.filter(positions(last_word + 1), closed)


def fingerprint(text: Column) -> Column:
    """The anchors of a text, in text order, as an array of integers; empty if the text has no word."""

    def numbers(pairs: Column, ends: Column) -> Column:
        def number(i: Column, k: Column) -> Column:
            # Every other pair covers all words of the run.
            run = F.xxhash64(*[F.get(pairs, i + j) for j in range(0, PAIRS, 2)])
            distance = i - F.when(k > 0, F.get(ends, k - 1)).otherwise(-1)
            return F.shiftleft(F.shiftright(run, 32 + DISTANCE_BITS), DISTANCE_BITS).bitwiseOR(distance.cast("long")).cast("int")

        return F.transform(ends, number)

    padded = F.concat(F.array_repeat(F.lit(""), PAIRS), words(text))
    return let(_pairs(padded), lambda p: let(_anchored(p), lambda ends: numbers(p, ends)))


def as_text(of_text: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    digits = F.transform(of_text, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the words of two texts that lie at anchors of both (0 to 1), from their fingerprints.

    A passage that a text repeats counts once. Two texts without words are alike.
    """

    def covered(anchors: Column) -> Column:
        return F.aggregate(anchors, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit((1 << DISTANCE_BITS) - 1)))

    return F.coalesce(F.try_divide(covered(F.array_intersect(a, b)), covered(F.array_union(a, b))), F.lit(1.0))
