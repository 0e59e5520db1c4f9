"""Token alignment against a plain version that compares the tokenizers' cuts one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from postwatch.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "one", "The cat sat on the mat.", "The cat sat on the mat.", "<|endoftext|> and <s> are plain text", "a  b\n\n\tc ", "naïve café ß 漢字 😀👩‍👧",
         "x" * 3000, "▁ is a mark of its own", " leading", "é \x00 \r\n", "<0x0A>", "word " * 4000 + "end", "ﬁ ½ ﻿"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain(texts, files):
    """The expected summary of each text."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    sizes = alignment.token_sizes(*files)
    rows = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        joined = "".join(map(b.id_to_piece, ids[1]))
        if text and "▁" in text and joined:  # the mark turns into a blank
            ids = [[], []]
        spans = [[], []]
        for side in (0, 1):
            at = 0
            for i in ids[side]:
                spans[side].append((at, at := at + int(sizes[side][i]), i))
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [",".join(str(i) for s, e, i in spans[0] if low <= s < high) + "|" + ",".join(str(i) for s, e, i in spans[1] if low <= s < high)
                  for low, high in zip([0, *common], common)]
        links, first = [], 0
        for s, e, i in spans[0]:
            while first < len(spans[1]) and spans[1][first][1] <= s:
                first += 1
            j = first
            while j < len(spans[1]) and spans[1][j][0] < e:
                links.append((i, spans[1][j][2]))
                j += 1
        rows.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    return [(na, nb, ng, len(ls), sum(counts[p] == best[p[0]] for p in ls), sum(counts[p] for p in ls), h) for na, nb, ng, ls, h in rows]


@pytest.mark.parametrize("pairs", [8_000_000, 20])
def test_summary_equals_the_plain_version(spark, monkeypatch, files, pairs):
    monkeypatch.setattr(alignment, "PAIRS", pairs)  # with few, the counts take several passes
    texts = TEXTS if pairs > 20 else TEXTS[:6]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, a string, row int")
    got = alignment.alignment_summary(alignment.align_tokens(docs, *files), len(alignment.token_sizes(*files)[1]))
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain(texts, files)


def test_empty_tables_have_no_alignment(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_summary(alignment.align_tokens(docs, *files), len(alignment.token_sizes(*files)[1])).count() == 0


def test_shared_cuts_are_all_found():
    draw = np.random.default_rng(2)
    for share in (0.02, 0.3, 0.9):
        for _ in range(50):
            a, b = (np.r_[np.flatnonzero(draw.random(200) < share), 200] for _ in range(2))
            assert a[alignment.shared_cuts(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})
