"""Token files, packing and mixing: exact round trips and brute-force sums."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelcast.llm import mixing, packing, token_files
from panelcast.llm.jobs import source_mixture, tokenizer_file
from panelcast.llm.tokens import Encoder, read_definition


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoder_matches_tokenizer(tokenizer):
    rng = np.random.default_rng(0)
    parts = ["ab", "C", ".", " ", "\n", "1", "'s", "é", "\t", "<|endoftext|>", "’", " ", "!!"]
    texts = ["", *("".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(3000))]
    expected = [as_bytes(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert Encoder(read_definition(tokenizer_file())).encode(pa.array(texts)) == expected


@pytest.mark.parametrize("ids", [[5], [7] * 4096, list(range(4000)), [0, 2**32 - 1], [3] * 100 + [50_000] * 3])
def test_block_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_token_files_round_trip(documents, tokenizer):
    rows = sorted((r.doc_id, r.text or "") for r in documents.collect())
    expected, start = [], 0
    for d, t in rows:
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        expected.append((d, start, len(ids), as_bytes(ids)))
        start += len(ids)
    got = token_files.read_tokens(token_files.write_tokens(documents, tokenizer_file())).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got) == expected


def test_packing_places_every_token_once(documents, tokenizer):
    rows = packing.pack(documents, tokenizer_file(), capacity=64, with_ids=True).collect()
    sequences, pieces = defaultdict(list), Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id, r.start, bytes(r.ids)] += 1
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    expected = Counter()
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        for a, b in [(0, first), *((a, a + 64) for a in range(first, len(ids), 64))]:
            expected[r.doc_id, a, as_bytes(ids[a:b])] += 1
    assert pieces == expected
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_sequences_follow_the_order_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 300)
    monkeypatch.setattr(packing, "STRETCH_ROWS", 5)
    rows = [(i, " ".join(["word"] * (i * 7 % 23 + 1))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    got = packing.pack_in_order(mixed, tokenizer_file(), capacity=64, with_ids=True)
    plain = packing.pack(mixed, tokenizer_file(), capacity=64, with_ids=True)
    assert got.dtypes == plain.dtypes
    got = sorted(got.collect(), key=lambda r: r.doc_id)
    content = lambda rows: Counter((r.doc_id, r.start, r.length, bytes(r.ids)) for r in rows)
    assert content(got) == content(plain.collect())
    assert all(a.sequence_id < b.sequence_id for a, b in zip(got, got[60:]))
    assert {r.sequence_id for r in got} == set(range(max(r.sequence_id for r in got) + 1))
    filled = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert packing.pack_in_order(mixed.where("doc_id < 0"), tokenizer_file()).count() == 0


def test_fullest_matches_all_combinations():
    rng = np.random.default_rng(2)
    for _ in range(50):
        counts = {int(x): int(rng.integers(1, 4)) for x in rng.choice(np.arange(2, 30), 4, replace=False)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        room = int(rng.integers(10, 60))
        used = packing.fullest(counts, room)
        assert all(n <= counts[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= room)


def test_targets_share_out_all_words(spark):
    sources = spark.createDataFrame([("a", 10, 1.0, 1.0), ("b", 1000, 2.0, 2.0), ("c", 500, 0.0, 6.0), ("d", 0, 1.0, 1.0)],
                                    "source string, source_size long, start_weight double, end_weight double")
    got = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert got["a"] == 30 and got["d"] == 0
    assert got["b"] / 2 == pytest.approx(got["c"] / 3)
    assert sum(got.values()) == pytest.approx(1510)


def test_mixture_follows_targets_and_time(spark):
    rows = [(i, " ".join(["w"] * (i % 9 + 1)), "hot" if i % 3 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    weights = spark.createDataFrame([("hot", 2.0, 0.0), (None, 0.0, 2.0)],
                                    "source string, start_weight double, end_weight double")
    plan = mixing.schedule(df, weights).collect()
    for size in {r.source_size for r in plan}:
        own = [r for r in plan if r.source_size == size]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 9
    mixed = [r.source for r in mixing.mix(df, weights).collect()]
    half = len(mixed) // 2
    assert mixed[:half].count("hot") > 2.5 * mixed[half:].count("hot")
    assert mixed == [r.source for r in mixing.mix(df.repartition(5), weights).collect()]


def test_mixture_job_gives_times(spark, tmp_path):
    """A source whose weight falls from 1.5 to 0.5 is taken earlier than one of even weight."""
    rows = [(i, " ".join(["w"] * (i % 9 + 1)), "ab c"[i % 2 * 3]) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mixture(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == list(range(600))
    assert all(len(r.positions or ()) * r["size"] == r.taken for r in got)
    mean = [np.mean([p for r in got if r.doc_id % 2 == k for p in r.positions or ()]) for k in (0, 1)]
    assert mean[0] == pytest.approx(5 / 12, abs=0.02) and mean[1] == pytest.approx(1 / 2, abs=0.02)


def test_odd_and_empty_tables(documents, no_documents):
    mixed = mixing.mix(documents, mixing.cycling_weights(documents))
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mix(no_documents, mixing.cycling_weights(no_documents)).count() == 0
    assert packing.pack(no_documents, tokenizer_file()).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(no_documents, tokenizer_file())).count() == 0
