"""The corpus pipeline on small made-up documents, from raw rows to token ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paystream.llm.jaccard_join import without_near_duplicates

WORDS = "the of and river stone cloud tree light shadow bird song wind rain leaf root hill valley sand wave".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 90) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(WORDS) for _ in range(9)).capitalize() + "." for _ in range(words // 9))


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], DOCUMENTS)


def test_near_duplicates_leave_row_by_row(spark):
    a, b, c = prose(1), prose(2), prose(3)
    near = a.rsplit(" ", 1)[0] + " end."
    docs = table(spark, [(3, a), (5, near), (5, b), (7, c), (7, c), (8, None), (8, None), (9, "")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(3, a), (5, b), (7, c), (8, ""), (9, "")]


@pytest.mark.parametrize("rows", [
    [(k, prose(k)) for k in range(12)] + [(20, prose(1)), (21, prose(4, 9000)), (22, None), (23, ""), (5, prose(5))], []],
    ids=["documents", "empty table"])
def test_all_stages_end_in_the_token_ids_of_kept_documents(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, 1, 0) for k, _ in rows[:5]], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(packed) == bool(rows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts, pieces, sequences = dict(rows), defaultdict(dict), defaultdict(list)
    for r in packed:
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
    for doc_id, own in pieces.items():
        ids = [token for start in sorted(own) for token in own[start]]
        assert ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
