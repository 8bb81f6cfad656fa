import os
import random

import pytest
from tokenizers import Tokenizer

from snapshift.llm.chunked_bpe import ChunkEncoder, chunks_of, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def made_up_texts(rng):
    """Words with accents, marks, contractions, special strings and rare white space, some stuck together."""
    pieces = ["we're", "it's", "é", "́", "<|startoftext|>", "<|endo", "ftext|>", "İstanbul", "naïve", "12,5", "…", "東京", " ", " ", "\x1c", "\x85", "'", "!?", "한국", "x"]
    for _ in range(60):
        yield "".join(rng.choice(pieces) + rng.choice(["", "", " ", "\n", "\t ", "\r"]) for _ in range(rng.randrange(400)))


@pytest.mark.parametrize("cut_bits", [{}, {"space_bits": 2, "other_bits": 3}, {"space_bits": 32, "other_bits": 1}])
def test_same_as_whole_texts(tokenizer, cut_bits):
    texts = list(made_up_texts(random.Random(4)))
    found = ChunkEncoder(open(FILE).read(), **cut_bits).encode([t.encode() for t in texts])
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shared_passages_share_chunks():
    rng = random.Random(1)
    words = [f"w{rng.randrange(9999)}" for _ in range(3000)]
    passage = " ".join(words).encode()
    one, other = chunks_of([b"some start " + passage, b"another beginning of it " + passage])
    assert b"".join(one) == b"some start " + passage
    assert len(set(one) & set(other)) >= len(one) - 2 > 10


def test_texts(spark, tokenizer, odd_documents, no_documents):
    rows = encode_texts(odd_documents, FILE).collect()
    assert len(rows) == odd_documents.count()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    joined = {r["doc_id"]: r["ids"] for r in encode_texts(odd_documents, FILE, as_text=True).collect()}
    assert joined == {r["doc_id"]: " ".join(map(str, r["ids"])) for r in rows}
    assert encode_texts(no_documents, FILE).count() == 0


def test_tokenizer_that_keeps_white_space(odd_documents):
    with pytest.raises(ValueError):
        encode_texts(odd_documents, FILE.replace("word_bpe_49k", "byte_bpe_50k"))
