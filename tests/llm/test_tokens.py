"""Token counts, token files and SentencePiece against the libraries themselves."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trialgraph.llm import sentencepiece_codec, token_files, tokens
from trialgraph.session import fresh_dir

from .rows import ODD, documents, prose

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ODD + ["It's THE End. don't<|endoftext|>x <|startoftext|> y", "İstanbul ΣΑΣ Σ", "é ä",
               "a b c\u0085d\x1ce", "½ ² ª ﬁ ß ẞ"]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(WORDS)
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_are_the_librarys(spark, expected):
    got = tokens.with_token_counts(documents(spark, TEXTS), WORDS).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(e) for i, e in enumerate(expected)}
    assert tokens.with_token_counts(documents(spark, []), WORDS).count() == 0
    with pytest.raises(ValueError):
        tokens.with_token_counts(documents(spark, TEXTS), WORDS, out="source")


def test_every_latin_character_gives_the_librarys_ids():
    # Alone, between letters, between signs and between words.
    texts = [t.replace("_", chr(c)) for c in range(0x250) for t in ("_", "a_b", "(_)", "Ab _ c__1")]
    own = tokens.ChunkEncoder(WORDS)
    got = [(n, ids.tolist()) for n, ids in own.ids(pa.array(texts))]
    want = [e.ids for e in own.library.encode_batch(texts, add_special_tokens=False)]
    assert np.concatenate([n for n, _ in got]).tolist() == [len(w) for w in want]
    assert sum((ids for _, ids in got), []) == sum(want, [])


def test_files_read_back(spark, expected):
    folder = fresh_dir(spark, "token-files-test")
    files = token_files.write_token_files(documents(spark, TEXTS).repartition(3), folder, WORDS, 2
                                          ).collect()
    got = token_files.read_token_files(spark, folder, files).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(TEXTS)))
    at = 0
    for r, ids in zip(got, expected):
        raw = np.array([*ids, 2], "<u4").tobytes()
        assert (r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) == (at, len(ids) + 1, zlib.crc32(raw))
        at += len(ids) + 1
    none = token_files.write_token_files(documents(spark, []), fresh_dir(spark, "none"), WORDS, 2)
    assert none.count() == 0
    assert token_files.read_token_files(spark, folder, []).count() == 0


def test_one_document_reads_one_frame_and_damage_is_seen():
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream, frame_ids=100)
    docs = {None: np.arange(3), 1: np.arange(0), 5: np.arange(250), 6: np.arange(40), 7: np.arange(70)}
    for key, ids in docs.items():
        writer.add(key, ids.astype(np.uint32))
    writer.close()
    reader = token_files.TokenFileReader(pa.BufferReader(stream.getvalue()))
    assert {k: len(v) // 4 for k, _, v in reader.documents()} == {k: v.size for k, v in docs.items()}
    opened = []
    frame = reader.frame
    reader.frame = lambda k: opened.append(k) or frame(k)
    assert reader.read(6).tolist() == list(range(40)) and len(opened) == 1
    with pytest.raises(KeyError):
        reader.read(8)
    damaged = bytearray(stream.getvalue())
    damaged[-14] ^= 1  # The checksum of the last entry but one stands before this.
    damaged[-9 - 12 - 2] ^= 1
    with pytest.raises(ValueError):
        list(token_files.TokenFileReader(pa.BufferReader(bytes(damaged))).documents())


def test_rebuilt_model_equals_sentencepiece(spark):
    peer = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = TEXTS + ["  a  b ", " x", "<s> </s> <unk> <0x0A>", "▁a b", "a\0b c", prose(3, 500)]
    got = {r.doc_id: r for r in sentencepiece_codec.encode_texts(documents(spark, texts), PIECES)
           .collect()}
    for i, t in enumerate(texts):
        assert got[i].ids == peer.encode(t or ""), t
        assert got[i].n_tokens == len(got[i].ids)
        assert got[i].round_trip == ("▁" not in (t or ""))
    library = sentencepiece_codec.build_tokenizer(PIECES)
    assert [e.ids for e in library.encode_batch([t or "" for t in texts])] == \
        [peer.encode(t or "") for t in texts]
    assert library.decode(peer.encode("été  là")) == "été  là"
    assert sentencepiece_codec.encode_texts(documents(spark, []), PIECES).count() == 0


def test_every_new_word_is_compared():
    # Made-up words; the comparison is made to fail for a late one.
    codec = sentencepiece_codec.Codec(PIECES)
    library = codec.peer

    class Other:
        def encode(self, words, num_threads):
            return [[] if w == "word900" else ids
                    for w, ids in zip(words, library.encode(words, num_threads=num_threads))]

    codec.peer = Other()
    with pytest.raises(ValueError, match="word900"):
        list(codec.encode(pa.array([" ".join(f"word{i}" for i in range(1000))])))
