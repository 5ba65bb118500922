"""Token ids against the tokenizer, and sequences that hold every piece once."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridhouse.llm.packing import WordEncoder, pack_documents, round_configurations, solve_configurations
from tests.llm.conftest import prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers():
    encoder, tokenizer = WordEncoder(FILE), Tokenizer.from_file(FILE)
    odd = ["", " ", "a\x1cb", "x <|endoftext|> y", "It's I'LL ''s 'sx ,'s", "µª²½ ÀÆÿŒſ ŉ İ K", "an’t “thing” é 日本語", "!!!!???? 12345 a1b2"]
    odd += ["".join(map(chr, range(33, 500))), " ".join(map(chr, range(9, 500))), " ".join(prose(3, 500)).title()]
    for text in odd:
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text[:40]


def test_every_piece_has_its_own_place(spark, documents):
    tokenizer = Tokenizer.from_file(FILE)
    rows = [(i, " ".join(prose(i, 40 * i % 1500 + 1))) for i in range(60)] + [(60, None), (61, ""), (62, "same"), (62, "same"), (None, "no id"), (63, " ".join(prose(9, 9000)))]
    packed = pack_documents(spark, documents(rows), FILE).collect()
    expected = Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = ids[k : k + 2048]
            expected[i, k // 2048, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in packed)
    assert len(sequences) <= total / 2048 * 1.02 + 2


def test_empty_table(spark, documents):
    assert pack_documents(spark, documents([]), FILE).count() == 0


@pytest.mark.parametrize("histogram", [{1025: 10}, {1024: 7}, {700: 30, 640: 31, 5: 3}, {2047: 4, 1: 9}, {}])
def test_configurations_reach_the_least_number(histogram):
    plan = round_configurations(histogram, solve_configurations(histogram, 2048), 2048)
    pieces = Counter()
    for filling, times in plan.items():
        assert sum(filling) <= 2048
        for length in filling:
            pieces[length] += times
    assert pieces == Counter(histogram)
    least = {1025: 10, 1024: 4, 700: 21, 2047: 5}.get(next(iter(histogram), None), 0)
    assert sum(plan.values()) <= least


def test_configurations_of_billions_of_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2048)}
    plan = round_configurations(histogram, solve_configurations(histogram, 2048), 2048)
    pieces = Counter()
    for filling, times in plan.items():
        for length in filling:
            pieces[length] += times
    assert pieces == Counter(histogram)
    assert sum(plan.values()) * 2048 <= 1.01 * sum(length * n for length, n in histogram.items())


def test_known_words_take_little_memory():
    encoder = WordEncoder(FILE)
    for start in range(0, 300_000, 20_000):
        encoder.encode(" ".join(f"w{k:x}" for k in range(start, start + 20_000)))
    assert 0 < len(encoder._known) <= 100_000
