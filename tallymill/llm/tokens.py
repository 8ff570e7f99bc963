"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymill.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    slice_by_size,
    concat_ranges,
    split_text_batches,
    unpack_bytes,
)
from tallymill.llm.tables import select_document_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower fraction of distinct words, so deduplication saves more work.
_BATCH_BYTES = 12 << 20
_CALL_BYTES = 1 << 16
_IDS_PER_BATCH = 1 << 16
_WORDS_PER_STRING = 64


@dataclass(frozen=True)
class Pieces:
    """The tokenized pieces of a document batch; piece ``i`` has the token ids ``ids[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


def tokenize_into_pieces(
    docs: DataFrame,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None
) -> DataFrame:
    """Return one ``(doc_id, piece, start, length, ids)`` row per piece, with ``ids`` packed as little-endian uint32.

    ``end_id`` is appended to every document, so an empty text yields one id. Only documents longer than ``capacity``
    are split: the first piece holds the remainder and all later pieces are full. No shuffle is required.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in Encoder(tokenizer_json.value).pieces(batches, capacity, end_id):
            yield pieces.rows.append_column(
                "ids", pack_bytes(pieces.ids, pieces.offsets)
            )

    return select_document_texts(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file or set TOKENIZER_DIR.")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class Encoder:
    """Encodes text as token ids without added special tokens, truncation or padding.

    Byte-level BPE never merges across word boundaries, so its input is split into words and each distinct word is
    encoded only once per batch. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so a thread pool per task would only cause contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _splits_at_word_boundaries(self.tokenizer)

    def pieces(
        self, batches: Iterable[pa.RecordBatch], capacity: int, end_id: int
    ) -> Iterator[Pieces]:
        """Encode batches of ``(doc_id, text)`` and split them as described in ``tokenize_into_pieces``."""
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids, offsets = self.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece) * capacity
            )
            start = np.maximum(end - capacity, 0)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece.astype(np.int32),
                "start": start,
            }
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield Pieces(
                pa.record_batch(columns | {"length": end - start}),
                ids_with_eos,
                lengths_to_offsets(end - start),
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = unpack_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = pack_bytes(data, boundaries).dictionary_encode()
        ids, offsets = self._encode_words(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        counts = np.diff(offsets)[codes]
        chunks = [
            ids[concat_ranges(offsets[codes[span]], counts[span])]
            for span in slice_by_size(counts, _IDS_PER_BATCH)
        ]
        return (
            np.concatenate(chunks or [ids]),
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode multiple words per string, then recover each word's token offsets from the token byte lengths."""
        data, offsets = unpack_bytes(words)
        should_split = ~_find_word_boundaries(data)[offsets]
        should_split[:-1] |= np.diff(offsets) < 2
        should_split[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(pack_bytes(data, offsets[should_split]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for span in slice_by_size(np.diff(unpack_bytes(texts)[1]), _CALL_BYTES):
            strings = texts[span].cast(pa.string()).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking where a split preserves pre-tokenization.

    A split is safe before a space followed by a letter, between a letter and a space, comma or period, and after a
    newline that follows a period and precedes a letter.
    """
    padded = np.pad(data, 2)
    is_letter = (padded | 0x20) - ord("a") < 26
    before = slice(1, -2)
    current = slice(2, -1)
    after = slice(3, None)
    is_space = padded == ord(" ")
    is_period = padded == ord(".")
    is_boundary = is_space[current] & is_letter[after]
    is_boundary |= is_letter[before] & (
        is_space[current] | is_period[current] | (padded[current] == ord(","))
    )
    is_boundary |= is_period[:-3] & (padded[before] == ord("\n")) & is_letter[current]
    return is_boundary


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[\w<|>/]+", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
