"""Token alignment against whole texts encoded by the libraries and cut by sets."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from zoneflow.llm import alignment
from zoneflow.llm.tokens import tokenizer_path

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ODD = ["a  b", " a", "a ", "\n", "\na", "a\n\n b  \n c\t\td \n e", "▁x", "x ▁ y", "ﬁ①", "é é", "\tq", "x\xa0y \xa0 z",
       "a　b", "<s>a</s> <|endoftext|>", "\x00a \x1c b", "中文字符没有空格" * 500, "🙂🙃 👩‍👩‍👧", "a\r\nb\r\n\r\nc", None, "",
       "a\x85 b \x85\nc", "{\r}\r >\r", "word " * 60_000]


def expected(rows):
    """Results of :func:`alignment.align_documents` from whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path(FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))
    # Byte-level vocabularies write a byte that shows as itself, the others in order from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(x): x for x in shown} | {chr(0x100 + i): x for i, x in enumerate(
        x for x in range(0x100) if x not in shown)}
    found, counts = {}, Counter()
    for key, text in rows:
        one, b = first.encode(" " + (text or ""), add_special_tokens=False), second.encode(text or "")
        a, whole = one.ids, (" " + (text or "")).encode()
        parts = [[bytes(letters[c] for c in x) for x in one.tokens],
                 [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x)
                  else second.id_to_piece(x).replace("▁", " ").encode() for x in b]]
        if not text or any(b"".join(x) != whole for x in parts):
            found[key] = None
            continue
        ends = [list(accumulate(map(len, x))) for x in parts]
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = [x.index(cut, at) + 1 for x, at in zip(ends, (i, j))]
            groups.append((a[i:to[0]], b[j:to[1]]))
            links += [(a[p], b[q]) for p in range(i, to[0]) for q in range(j, to[1])
                      if ends[0][p] > ends[1][q] - len(parts[1][q]) and ends[1][q] > ends[0][p] - len(parts[0][p])]
            i, j = to
        found[key] = (a, b, groups, links)
        counts.update(set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for key, x in found.items():
        if x is None:
            yield key, 0, 0, 0, 0, 0, 0, ""
            continue
        a, b, groups, links = x
        said = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        yield (key, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(said.encode()).hexdigest())


def test_alignment_equals_that_of_whole_texts(spark, corpus):
    rows = [*corpus, *((10_000 + i, text) for i, text in enumerate(ODD)), (10_000, ODD[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as links", "1 as block")
    files = [tokenizer_path(x) for x in FILES]
    found = alignment.align_documents(table, *files, block_links=3000)
    unique = dict(rows)
    assert len(rows) == len(unique) + 1
    got = sorted(map(tuple, found.collect()))
    assert got.count(next(x for x in got if x[0] == 10_000)) == 2
    # A repeated row counts as a document of its own.
    want = sorted(expected([(i if n < len(rows) - 1 else -1, text) for n, (i, text) in enumerate(rows)]))
    assert [x[1:] for x in got if x[0] != 10_000] == [x[1:] for x in want if x[0] not in (-1, 10_000)]
    assert alignment.align_documents(table.where("false"), *files).count() == 0


def test_cuts_are_all_shared_ends():
    groups = lambda *ends, **leaf: [tuple(x) for x in alignment.shared_cuts(*map(np.array, ends), **leaf).tolist()]
    first, second = [2, 3, 5, 9, 12, 13, 20], [1, 3, 4, 9, 10, 11, 13, 15, 20]
    same = list(range(1, 200))
    for leaf in (1, 4, 4096):
        assert groups(first, second, leaf=leaf) == [(0, 2, 0, 2), (2, 4, 2, 4), (4, 6, 4, 7), (6, 7, 7, 9)]
        assert groups(same, same, leaf=leaf) == [(i, i + 1, i, i + 1) for i in range(199)]
        assert groups([4, 5], [1, 2, 5], leaf=leaf) == [(0, 2, 0, 3)]
    draw = np.random.default_rng(3)
    for share in (0.9, 0.3, 0.01):
        one, two = [np.append(np.flatnonzero(draw.random(5000) < share), 5000) for _ in range(2)]
        ends = np.intersect1d(one, two)
        want = [(int((one <= x).sum()), int((two <= x).sum())) for x in ends]
        assert all([(b, d) for _, b, _, d in groups(one, two, leaf=leaf)] == want for leaf in (1, 50, 4096))
