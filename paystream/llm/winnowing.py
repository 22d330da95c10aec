"""Document fingerprints by winnowing, as column expressions.

Every run of GRAM_WORDS words has a hash. Of each WINDOW neighbouring runs the
one with the smallest hash is kept, the rightmost of equal ones. Texts that
share GRAM_WORDS + WINDOW - 1 words in a row therefore share a kept hash, and
its position tells where the passage lies in each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 8
# Words are runs of letters and digits. Characters of scripts that don't space
# their words (Thai, kana, Han) count as a word each.
UNSPACED = r"([\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF])"
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"

# A kept run is one number, so that the least of a window is also its rightmost:
# 32 bits of the hash, then 31 bits that fall as the position rises.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def winnowed(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The kept runs of a text in order, each as one number.

    Case and all that is neither letter nor digit are ignored. A text shorter
    than a run is one run, a text without words or NULL has none.
    """
    def grams(words: Column) -> Column:
        runs = F.slice(words, 1, F.greatest(F.size(words) - (gram_words - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(runs, lambda word, at: F.shiftleft(
            F.xxhash64(word, *[F.get(words, at + k) for k in range(1, gram_words)]).bitwiseAND(0xFFFFFFFF), POSITION_BITS)
            .bitwiseOR(LAST_POSITION - at))

    def least_with(step: int) -> Callable[[Column], Column]:
        return lambda runs: F.zip_with(runs, F.slice(runs, 1 + step, F.greatest(F.size(runs), F.lit(1))),
                                       lambda a, b: F.least(a, b))

    def least(runs: Column) -> Column:
        # The least of 1, 2, 4, ... neighbours; two such spans make up a whole window.
        found, span = runs, 1
        while span < window:
            step = min(span, window - span)
            found = _with(found, least_with(step))
            span += step
        return F.slice(found, 1, F.greatest(F.size(runs) - (window - 1), F.lit(1)))

    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    words = F.transform(F.array_remove(F.split(spaced, BETWEEN_WORDS), ""), lambda word: F.xxhash64(word))
    return F.array_distinct(_with(_with(words, grams), least))


def kept_hashes(runs: Column) -> Column:
    """The distinct hashes of kept runs, without their positions."""
    return F.array_distinct(F.transform(runs, lambda run: (F.shiftright(run, POSITION_BITS) - (1 << 31)).cast("int")))


def fingerprint_text(runs: Column) -> Column:
    """Kept runs as ``position:hash``, joined by spaces."""
    return F.concat_ws(" ", F.transform(runs, lambda run: F.concat(
        (LAST_POSITION - run.bitwiseAND(LAST_POSITION)).cast("string"), F.lit(":"), F.lower(F.hex(F.shiftright(run, POSITION_BITS))))))


def likeness(hashes: Column, others: Column) -> Column:
    """Share of hashes that two fingerprints have in common: 1 if they are alike or both empty."""
    total = F.size(hashes) + F.size(others)
    return F.coalesce(_with(F.size(F.array_intersect(hashes, others)).cast("double"),
                            lambda common: F.try_divide(common, total - common)), F.lit(1.0))
