"""Fingerprints against a plain version that looks at every window, on made-up texts."""

from __future__ import annotations

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from paystream.llm.winnowing import GRAM_WORDS, WINDOW, fingerprint_text, kept_hashes, likeness, winnowed

WORDS = "sun moon river Stone cloud tree lîght shadow bird 1 22".split()


def plain_fingerprint(text: str | None) -> list[tuple[int, int]]:
    """Position and hash of the kept runs."""
    words = [xxhash.xxh64_intdigest(w.lower().encode(), 42) for w in re.findall(r"[一-鿿]|[^\W_一-鿿]+", text or "")]
    hashes = []
    for at in range(max(len(words) - GRAM_WORDS + 1, min(len(words), 1))):
        seed = 42
        for word in words[at:at + GRAM_WORDS]:
            seed = xxhash.xxh64_intdigest(struct.pack("<Q", word), seed)
        hashes.append(seed & 0xFFFFFFFF)
    kept = {max(range(at, min(at + WINDOW, len(hashes))), key=lambda k: (-hashes[k], k))
            for at in range(max(len(hashes) - WINDOW + 1, min(len(hashes), 1)))}
    return [(at, hashes[at]) for at in sorted(kept)]


def texts() -> list[str | None]:
    draw = random.Random(8)
    made = ["".join(draw.choice(WORDS) + draw.choice([" ", "\n", ", ", "--"]) for _ in range(n)) for n in range(1, 60)]
    # Missing, empty and wordless texts, one word over and over, unspaced script, a very long text.
    return [None, "", " .,\n", "one", "same " * 50, "早上好 世界早上好" * 9, "x" * 100_000, *made, " ".join(made * 20)]


def test_kept_runs_are_the_rightmost_minima_of_all_windows(spark):
    rows = spark.createDataFrame(list(enumerate(texts())), "id int, text string")
    found = {r.id: r.f for r in rows.select("id", fingerprint_text(winnowed(F.col("text"))).alias("f")).collect()}
    for k, text in enumerate(texts()):
        assert found[k] == " ".join(f"{at}:{value:x}" for at, value in plain_fingerprint(text)), text
    assert rows.limit(0).select(winnowed(F.col("text"))).count() == 0


def test_a_long_enough_shared_passage_is_always_found(spark):
    draw = random.Random(4)
    passage = " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(GRAM_WORDS + WINDOW - 1))
    around = lambda: " ".join(str(draw.randrange(10**9)) for _ in range(draw.randrange(40)))
    rows = spark.createDataFrame([(f"{around()} {passage} {around()}", f"{around()} {passage} {around()}") for _ in range(50)], "a string, b string")
    hashes = [kept_hashes(winnowed(F.col(c))) for c in "ab"]
    assert rows.where(likeness(*hashes) == 0).count() == 0


def test_likeness_is_the_shared_part(spark):
    row = spark.sql("select array(1, 2, 3) a, array(2, 3, 4) b, array(9) c, cast(array() as array<int>) e")
    found = row.select(*[likeness(F.col(x), F.col(y)) for x, y in ("aa", "ab", "ac", "ae", "ee")]).first()
    assert tuple(found) == (1.0, 0.5, 0.0, 0.0, 1.0)
