import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from lookback.llm import pieces
from lookback.llm.queries import joined_ids, piece_model

TEXTS = ["", " ", "a  b ", "Zwölf Boxkämpfer\njagen\tViktor.", "\U0001f600 é ﬁ ½ Å ①", "▁ x", "x" * 50_000, None]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_spans_cover_the_text_and_ids_decode(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    docs = spark.createDataFrame([(t, 0) for t in TEXTS], "text string, decoded int")
    rows = pieces.decode(pieces.encode(docs, piece_model()), piece_model()).collect()
    for row in rows:
        data, ids = (row.text or "").encode(), library.encode(row.text or "")
        assert row.piece_ids == ids and row.decoded == library.decode(ids)
        assert joined_ids(pieces.np.array(ids, "i")).decode() == ",".join(map(str, ids))
        assert b"".join(data[a:b] for a, b in zip(row.piece_starts, row.piece_ends, strict=True)) == data


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_gives_what_the_library_gives(rule):
    folder = os.path.join(os.path.dirname(sentencepiece.__file__), "package_data")
    with open(os.path.join(folder, f"{rule}.bin"), "rb") as file:
        compiled = file.read()
    with open(piece_model(), "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    model.normalizer_spec.precompiled_charsmap = compiled
    model.normalizer_spec.remove_extra_whitespaces = True
    traced = pieces.PieceModel(model.SerializeToString())
    for text in [*TEXTS[:-1], "  Ｆｕｌｌ　width  ﷺ  "]:
        before, sizes = traced.normalized_sizes(text.encode())
        assert before + sizes.sum() == len(traced.processor.normalize(text).encode())
        bounds = traced.encode(text).bounds
        assert (bounds[1:] >= bounds[:-1]).all()
