import os

import pytest

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm.pieces import SPACE, PieceCodec, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The quick brown fox", " lead", "trail ", "  two  spaces   three", "line\nbreak\r\n\ttab", f"a{SPACE}b{SPACE}", SPACE,
         "", " ", "\n", "漢字かな 🙂 é\u0301", "\x00\x01", "x" * 5000, "word " * 3000, "𐍈𐍈"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL)


@pytest.mark.parametrize("text", TEXTS)
def test_decoding_gives_back_the_text(codec, text):
    assert codec.decode(codec.encode(text)) == text


def test_no_segmentation_scores_higher(codec):
    scores = {piece: score for piece, (_, score, _) in codec._automaton.items()}

    def best(text):
        top = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            top[end] = max((top[start] + scores[text[start:end]] for start in range(end) if text[start:end] in scores),
                           default=float("-inf"))
        return top[-1]

    for _, text, *_ in documents(4)[:30]:
        ids = codec.encode(text)
        pieces = [codec._decoded[i].decode().replace(" ", SPACE) for i in ids if codec._decoded[i] != b"\n"]
        whole = [SPACE + text.replace(" ", SPACE).split("\n")[0], *text.replace(" ", SPACE).split("\n")[1:]]
        assert sum(scores[p] for p in pieces) == pytest.approx(sum(map(best, whole)))


def test_documents(spark):
    rows = documents(5)
    found = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, DOC_SCHEMA), MODEL).collect()}
    for doc_id, text, *_ in rows:
        row = found[doc_id]
        assert row.exact is (None if text is None else True)
        assert row.n_tokens == (None if text is None else len(row.token_ids))
    assert encode_documents(spark.createDataFrame([], DOC_SCHEMA), MODEL).count() == 0
