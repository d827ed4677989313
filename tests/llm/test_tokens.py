"""Token ids and counts against the libraries that own the vocabularies."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablescope.llm import bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")

# Made-up texts: white space, special tokens, contractions, scripts, composed letters, control characters.
TEXTS = [
    None, "", " ", "a  b", "\n\n x", "ﬁ Ａ", "<s> hi </s>", "▁▁a", "\x00a", "a​b", "don't I'VE ΣΑΣ İx", "é é ́",
    "<|endoftext|>x<|startoftext|> <|endoftext", "a\x1cb c d", "12345 ½", "漢字かな", "x" * 5000,
    "ab" * 3000 + " " * 40 + "\t" * 9, "😀😀 \"'s", "aaaa     b", "the same words, the same words.", "the same words, the same words.",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_library(texts):
    from tokenizers import Tokenizer

    definition = bpe.read_definition()
    library = Tokenizer.from_str(definition)
    for r in bpe.encode(texts, definition, decoded="decoded").collect():
        want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_counts_equal_the_library(texts):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(texts, token_counts.read_vocabulary(path)).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_empty_table(spark, texts):
    assert bpe.encode(texts.limit(0), bpe.read_definition()).collect() == []


def test_the_cleaned_corpus_holds_token_ids(spark, texts):
    import corpus_pipeline

    codec = bpe.Codec(bpe.read_definition())
    got = corpus_pipeline.encode(spark, texts.drop("ids").withColumn("lang", F.lit("en")), "").collect()
    assert {r.doc_id: (r.lang, list(r.ids)) for r in got} == {i: ("en", codec.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert all(r.decoded_sha256 == sha256(codec.decode(r.ids).encode()).hexdigest() for r in got)
