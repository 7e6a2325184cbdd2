"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent words.

Spark counts all words, encodes the most frequent ones and compiles them into a transducer that each
executor memory-maps. Most words are then encoded by a transducer lookup, and the rest fall back to
exact BPE merging. The lexicon is only an optimisation and never changes the output.
"""

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path, PurePosixPath
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadspan.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
)
from roadspan.llm.corpus import select_id_and_text
from roadspan.llm.merging import MergeTable, merge_symbols
from roadspan.llm.tasks import Batches, map_batches, split_batches, split_by_label
from roadspan.llm.transducer import Transducer, compile_transducer
from roadspan.llm.words import count_words, most_frequent_words, split_words
from roadspan.sources.scratch import write_shared_file

_PIECE_BYTES, _TOKENS_AT_ONCE = 2 << 20, 1 << 19
_SHORT_PART_LENGTH = 48
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


class _WordEncoder:
    """Encodes words using the normalizer, pre-tokenizer and BPE merges from a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        splits_on_whitespace = self._parts(f" {ascii_lowercase} \n a") == [
            ascii_lowercase,
            "a",
        ]
        if (
            model["type"] != "BPE"
            or not self._suffix
            or not splits_on_whitespace
            or self._parts("é") == ["é"]
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that marks word ends and drops white space"
            )
        self._ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        merges = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in self._ranks
        ]
        self._table = MergeTable(np.array(merges))
        alphabet = [
            chr(code_point) for code_point in range(ord(max(ByteLevel.alphabet())) + 1)
        ]
        self._inner_ids = np.array([self._ids.get(symbol, -1) for symbol in alphabet])
        self._final_ids = np.array(
            [self._ids.get(symbol + self._suffix, -1) for symbol in alphabet]
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _parts(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    def _prepare(self, word: bytes) -> list[str | int]:
        """Pre-tokenize a word, returning short parts as unmerged strings, and special tokens and long parts as ids."""
        if len(word) <= _SHORT_PART_LENGTH and word.isalpha() and word.islower():
            return [word.decode()]
        parts = []
        for segment in self._special.split(word.decode(errors="replace")):
            if segment in self._special_ids:
                parts.append(self._special_ids[segment])
                continue
            for part in self._parts(segment):
                if len(part) <= _SHORT_PART_LENGTH:
                    parts.append(part)
                else:
                    parts += map(
                        self._ids.get,
                        merge_symbols(
                            [*part[:-1], part[-1] + self._suffix], self._ranks
                        ),
                    )
        return parts

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        parts_by_word = list(map(self._prepare, words.to_numpy(zero_copy_only=False)))
        parts = list(chain.from_iterable(parts_by_word))
        resolved_ids = {
            index: part for index, part in enumerate(parts) if isinstance(part, int)
        }
        for index in resolved_ids:
            parts[index] = "?"
        code_points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        ids = self._inner_ids[code_points]
        offsets = lengths_to_offsets(list(map(len, parts)))
        ids[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        ids[offsets[list(resolved_ids)]] = list(resolved_ids.values())
        ids, part_indices = self._table.merge(ids, offsets_to_row_indices(offsets))
        return to_list_array(
            ids.astype(np.int32),
            np.searchsorted(
                part_indices, lengths_to_offsets(list(map(len, parts_by_word)))
            ),
        )


def build_lexicon(
    docs: DataFrame, tokenizer_path: str, max_words: int = 1 << 18
) -> bytes:
    """Compile up to ``max_words`` of the most frequent repeated words in ``text`` into a serialised transducer."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_words(batches: Batches) -> Batches:
        encoder = _WordEncoder(tokenizer_json)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode(batch["word"]))

    def compile_words(batches: Batches) -> Batches:
        entries = (
            (row["word"], tuple(row["ids"]))
            for batch in batches
            for row in batch.to_pylist()
        )
        yield pa.record_batch({"transducer": [compile_transducer(entries)]})

    frequent_words = most_frequent_words(
        count_words(select_id_and_text(docs)), max_words, min_occurrences=2
    )
    repartitioned_words = frequent_words.select("word").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    encoded_words = map_batches(
        repartitioned_words, encode_words, "word binary, ids array<int>"
    )
    return bytes(
        map_batches(
            encoded_words.repartition(1), compile_words, "transducer binary"
        ).collect()[0][0]
    )


def _make_encoder(
    docs: DataFrame, tokenizer_path: str, lexicon: bytes | None
) -> Callable[[Batches], Batches]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    lexicon_path = write_shared_file(
        docs.sparkSession,
        "lexicon.arrow",
        lexicon or build_lexicon(docs, tokenizer_path),
    )
    docs.sparkSession.sparkContext.addFile(lexicon_path)

    def encode_texts(batches: Batches) -> Batches:
        transducer = Transducer(SparkFiles.get(PurePosixPath(lexicon_path).name))
        encoder = _WordEncoder(tokenizer_json)
        for batch in split_batches(batches, _PIECE_BYTES):
            words = split_words(batch["text"])
            in_lexicon, lexicon_ids = transducer.look_up(words.distinct)
            fallback_ids = encoder.encode(words.distinct.filter(~in_lexicon))
            take_indices = np.where(
                in_lexicon,
                np.arange(len(in_lexicon)),
                len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
            )
            ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
                take_indices[words.codes]
            )
            ids = to_list_array(
                ids_by_word.values, ids_by_word.offsets.to_numpy()[words.bounds]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_texts


def _make_decoder(tokenizer_path: str) -> Callable[[Batches], Batches]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError("tokenizers with a decoder of their own are not supported")
    vocab = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )

    def decode_ids(batches: Batches) -> Batches:
        for batch in batches:
            for sub_batch in split_by_label(
                batch, batch["ids"].offsets.to_numpy()[1:] // _TOKENS_AT_ONCE
            ):
                ids = sub_batch["ids"].flatten().fill_null(-1).to_numpy()
                in_vocab = (ids >= 0) & (ids < len(vocab))
                offsets = lengths_to_offsets(in_vocab)[
                    lengths_to_offsets(
                        sub_batch["ids"].value_lengths().fill_null(0).to_numpy()
                    )
                ]
                yield sub_batch.append_column(
                    "text",
                    pc.binary_join(
                        to_list_array(vocab.take(ids[in_vocab]), offsets), " "
                    ),
                )

    return decode_ids


def encode(
    docs: DataFrame, tokenizer_path: str, lexicon: bytes | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the tokenizers library without added tokens.

    The lexicon must come from the same tokenizer, and is built from ``docs`` if omitted. Null or blank
    text produces no ids. Texts and words are never truncated. Rows are encoded independently, so null
    ids and duplicate rows are preserved. Other columns are ignored.
    """
    return map_batches(
        select_id_and_text(docs),
        _make_encoder(docs, tokenizer_path, lexicon),
        _ENCODED_SCHEMA,
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text`` (the tokens joined by single spaces).

    This matches the tokenizers library when no decoder is configured. Special tokens are kept. Null
    and unknown ids are skipped, and a null list decodes to an empty string. Other columns are ignored.
    """
    df = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(df, _make_decoder(tokenizer_path), _DECODED_SCHEMA)


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, lexicon: bytes | None = None
) -> DataFrame:
    """Run ``encode`` followed by ``decode`` in one Python worker instead of two."""
    encoder = _make_encoder(docs, tokenizer_path, lexicon)
    decoder = _make_decoder(tokenizer_path)
    return map_batches(
        select_id_and_text(docs),
        lambda batches: decoder(encoder(batches)),
        _DECODED_SCHEMA,
    )
