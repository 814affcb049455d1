import os
import zlib

import numpy as np
from corpus import documents, odd_tables, texts
from tokenizers import Tokenizer

from haulage.llm import packing, token_lengths

FOLDER = os.environ["TOKENIZER_DIR"]


def ids_of(some):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]


def test_pieces_cover_every_document_and_fit(spark):
    rows = packing.pack_documents(documents(spark), FOLDER, room=256).toPandas()
    for doc_id, ids in enumerate(ids_of(texts())):
        ids = np.array([*ids, 2], "<u4")
        pieces = rows[rows.doc_id == doc_id].sort_values("piece")
        assert pieces.piece.tolist() == list(range(-(-len(ids) // 256)))
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist() and pieces.length.sum() == len(ids)
        for start, length, digest in zip(pieces.start, pieces.length, pieces.ids_crc32):
            assert zlib.crc32(ids[start : start + length].tobytes()) == digest
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 256 + 1


def test_leftovers_of_partitions_are_merged(spark):
    docs = documents(spark, ["word " * 30] * 64).repartition(32)
    rows = packing.pack_documents(docs, FOLDER, room=1024).toPandas()
    assert len(rows) == 64 and rows.sequence_id.nunique() <= rows.length.sum() / 1024 + 1


def test_long_documents_meet_short_ones_of_other_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "PER_TASK", 1_000)
    long, short = (documents(spark, [" word" * n] * 2_000).coalesce(1) for n in (700, 300))
    rows = packing.pack_documents(long.unionByName(short), FOLDER, room=1024).toPandas()
    assert len(rows) == 4_000 and rows.sequence_id.nunique() <= 1.05 * 2_000  # 2,667 if each partition packs its own


def test_best_fit_puts_each_item_where_least_room_is_left():
    packed = packing.best_fit([(n, [n]) for n in (6, 5, 4, 3, 2)], 10)
    assert sorted((filled, sorted(pieces)) for filled, pieces in packed) == [(10, [4, 6]), (10, [2, 3, 5])] or sorted(
        filled for filled, _ in packed
    ) == [10, 10]


def test_best_fit_by_counts_is_as_tight_as_by_items():
    rng = np.random.default_rng(6)
    for room, most in ((10, 30), (64, 400), (1024, 50_000)):
        lengths = rng.integers(1, room + 1, most)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        merges = packing.Merges(counts, room)
        assert merges.sequences == len(packing.best_fit([(n, []) for n in lengths.tolist()], room))
        length = np.repeat([*counts], [*counts.values()])
        sequence, start = merges.place(length, np.concatenate([np.arange(n) for n in counts.values()]))
        order = np.lexsort([start, sequence])
        sequence, start, end = sequence[order], start[order], (start + length)[order]
        new = np.append(True, sequence[1:] != sequence[:-1])
        assert (start[new] == 0).all() and (start[1:][~new[1:]] == end[:-1][~new[1:]]).all() and end.max() <= room
        assert new.sum() == merges.sequences


def test_special_tokens_in_a_text(spark):
    some = ["one <|endoftext|> two", "<|endoftext|>", "  <|endoftext|>\n\n<|endoftext|>x <|endoftext"]
    rows = {r.doc_id: r for r in packing.pack_documents(documents(spark, some), FOLDER).collect()}
    for doc_id, ids in enumerate(ids_of(some)):
        assert 50256 in ids and rows[doc_id].ids_crc32 == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())


def test_limits_match_plain_sums(spark):
    lengths = np.array([len(ids) for ids in ids_of(texts())])  # no text has a special token's string
    source = np.arange(len(lengths)) % 3
    histogram = token_lengths.length_histogram(documents(spark), FOLDER, ["source"])
    found = token_lengths.limit_totals(histogram, ["source"]).collect()
    assert len(found) == sum(len(set(lengths[source == s])) for s in range(3))
    for row in found:
        own = lengths[source == int(row.source[1])]
        assert (row.docs, row.docs_longer) == ((own == row.length).sum(), (own > row.length).sum())
        assert row.total_tokens == own.sum() and row.truncated_tokens == np.minimum(own, row.length).sum()
        assert abs(row.quantile - (own <= row.length).mean()) < 1e-12


def test_odd_tables(spark):
    tables = odd_tables(spark)
    assert {k: packing.pack_documents(t, FOLDER).count() for k, t in tables.items()} == {"empty": 0, "repeated": 6, "clashing": 3}
    totals = {k: token_lengths.limit_totals(token_lengths.length_histogram(t, FOLDER)) for k, t in tables.items()}
    assert {k: t.agg({"docs": "sum"}).first()[0] for k, t in totals.items()} == {"empty": None, "repeated": 6, "clashing": 3}
