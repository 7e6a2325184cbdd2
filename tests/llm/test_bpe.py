"""Test transducer-based BPE encoding and decoding against the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadspan.llm import bpe
from roadspan.llm.queries import WORD_TOKENIZER, bpe_round_trip, resolve_tokenizer_path
from roadspan.llm.transducer import Transducer, compile_transducer
from tests.llm.samples import assert_same_rows, documents, edge_case_rows, sha256


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


def encode_with_reference(rows, path):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


def build_transducer(content, folder):
    (folder / "lexicon").write_bytes(content)
    return Transducer(str(folder / "lexicon"))


def test_transducer_returns_ids_for_known_words_and_rejects_unknown_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))) for _ in range(1500)}
    )
    lexicon = {
        word: tuple(rng.choices(range(3), k=rng.randint(0, 4)))
        for word in rng.sample(words, 400)
    }
    accepted, ids = build_transducer(
        compile_transducer(lexicon.items()), tmp_path
    ).look_up(pa.array(words))
    assert accepted.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [list(lexicon.get(word, ())) for word in words]


def test_common_suffixes_share_states(tmp_path):
    lexicon = [
        (bytes([stem]) + suffix, (stem, len(suffix)))
        for stem in b"abcdefgh"
        for suffix in (b"ing", b"ed")
    ]
    # Expected states: initial, after any stem, after "i", "in" and "e", and before the final arc.
    assert build_transducer(compile_transducer(lexicon), tmp_path).n_states == 6


def test_lexicon_contains_most_frequent_words(spark, path, tmp_path):
    docs = documents(
        spark,
        [(1, "Often, Often, Often, twice twice once"), (2, "thrice thrice\nthrice")],
    )
    lexicon = build_transducer(bpe.build_lexicon(docs, path, max_words=2), tmp_path)
    accepted, _ = lexicon.look_up(pa.array([b"Often,", b"thrice", b"twice", b"once"]))
    assert accepted.tolist() == [True, True, False, False]


@pytest.mark.parametrize(
    "lexicon", [None, compile_transducer([])], ids=["own lexicon", "every word unseen"]
)
def test_edge_case_round_trip_matches_reference_tokenizer(spark, path, lexicon):
    rng = random.Random(2)
    parts = [
        "'s",
        "'LL",
        "<|startoftext|>",
        "<|",
        *"aΣÉ\u0301 \n\u30001².한\u1112\u1161",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=30))) for n in range(200)
    ]
    encoded = bpe.encode(documents(spark, rows), path, lexicon)
    assert_same_rows(bpe.decode(encoded, path), encode_with_reference(rows, path))


def test_decoding_skips_null_and_unknown_ids(spark, path):
    rows = [(1, None, "x"), (2, [0, None, -1, 10**6, 1], "x")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>, text string")
    assert_same_rows(
        bpe.decode(encoded, path).select("doc_id", "text"), [(1, ""), (2, '! "')]
    )


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, path, corpus_dir, corpus_rows
):
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encode_with_reference(corpus_rows, path)
    ]
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)
