import io
import os

import numpy as np
import pytest
import sentencepiece
from corpus import documents, odd_tables, texts
from sentencepiece import sentencepiece_model_pb2

from haulage.llm import piece_lattice as lattice


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def scored(model):
    """The same pieces as a unigram model, the order of merges as scores; runs of spaces count as the rarest piece."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    rarest = min(p.score for p in spec.pieces if p.type == p.NORMAL and p.piece.strip(lattice.SPACE))
    for p in spec.pieces:
        p.score = max(p.score, rarest - 1)
    return spec.SerializeToString()


def assert_ids_of_library(spark, some, model):
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sorted(lattice.encode_documents(documents(spark, some), model).collect(), key=lambda r: (r.doc_id, r.chunk))
    assert all(r.restored for r in rows)
    for doc_id, text in enumerate(some):
        assert [i for r in rows if r.doc_id == doc_id for i in r.ids] == own.encode(text or ""), (text or "")[:40]


def test_merged_ids_are_those_of_the_library(spark, model):
    long = ["unbroken" * 9_000, "漢字かな" * 9_000, " " * 30_000, "𝄞é" * 9_000, "a  b " * 9_000]
    assert_ids_of_library(spark, [*texts(), *long], model)


def test_scored_ids_are_those_of_the_library(spark):
    file = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts()[:40]), model_writer=file, vocab_size=300, model_type="unigram", byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    assert_ids_of_library(spark, texts(), file.getvalue())


def best_score(pieces, text):
    best = np.full(len(text) + 1, -np.inf)
    best[0] = 0
    for at in range(len(text)):
        for end, score in pieces.steps(text, at):
            best[end] = max(best[end], best[at] + score)
    return best[-1]


def score_of(pieces, ids):
    total, spelled = 0, b""
    for piece in map(pieces.processor.id_to_piece, ids):
        if piece in pieces.scores:
            total += pieces.scores[piece]
        else:  # a byte of a character that has no piece
            spelled += bytes([int(piece[3:5], 16)])
    return total + len(spelled.decode()) * pieces.unknown


def test_chunks_are_segmented_as_well_as_the_whole_text(spark, scored, monkeypatch):
    monkeypatch.setattr(lattice, "CHUNK", 64)
    monkeypatch.setattr(lattice, "SPARE", 8)
    monkeypatch.setattr(lattice, "SPAN", 3)
    pieces = lattice.Pieces(scored)
    some = ["internationalisation" * 40, "no spaces " + "antidisestablishment" * 30 + " end", "漢字かな" * 90, "    " * 100, "a b " * 99, "x"]
    rows = sorted(encode_locally(spark, some, scored, pieces))
    for doc_id, text in enumerate(some):
        ids = [i for row in rows if row[0] == doc_id for i in row[2]]
        prepared = lattice.SPACE + text.replace(" ", lattice.SPACE)
        assert score_of(pieces, ids) == pytest.approx(best_score(pieces, prepared), abs=0.5)
        assert pieces.processor.decode(ids) == " " + text


def encode_locally(spark, some, model, pieces):
    """The operator's steps on chunks of 64 characters, which workers with their own settings would not cut."""
    for doc_id, text in enumerate(some):
        text = lattice.SPACE + text.replace(" ", lattice.SPACE)
        bounds = lattice.chunk_bounds(text)
        matrices = [pieces.matrix(text, a, b) for a, b in zip(bounds, bounds[1:])]
        states = lattice.best_states(matrices, 0, 0)
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            yield doc_id, k, pieces.processor.encode(text[a + states[k] : b + states[k + 1]])


def test_product_is_associative(model):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(-9, 0, (3, 5, 5)).astype(float)
    assert np.array_equal(lattice.times(lattice.times(a, b), c), lattice.times(a, lattice.times(b, c)))


@pytest.mark.parametrize("kind", ["model", "scored"])
def test_round_trip_of_all_texts(spark, kind, request):
    model = request.getfixturevalue(kind)
    some = [*texts(), "unbroken" * 9_000]
    encoded = lattice.encode_documents(documents(spark, some), model)
    rows = sorted(lattice.decode_documents(encoded, model).collect())
    assert encoded.where("NOT restored").count() == 0
    for doc_id, text in enumerate(some):
        assert "".join(r.text for r in rows if r.doc_id == doc_id) == (text or "")
    assert sum(r.doc_id == len(some) - 1 for r in rows) == 9


def test_odd_tables(spark, model, scored):
    for kind in (model, scored):
        found = {k: lattice.encode_documents(t, kind).count() for k, t in odd_tables(spark).items()}
        assert found == {"empty": 0, "repeated": 6, "clashing": 3}
