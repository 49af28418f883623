"""BPE encoding and decoding of documents with a tokenization automaton.

The merges in a ``tokenizer.json`` file are compiled once (see `bpe_automaton`) and broadcast;
table size depends only on the vocabulary. Pre-tokenization follows the file's configuration (see
`bpe_words`). Token ids are packed as little-endian uint32, the format trainers expect.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from tripgauge.llm.batches import flatten_bytes, slice_batches_by_size
from tripgauge.llm.bpe_automaton import Automaton, compile_merges
from tripgauge.llm.bpe_words import (
    SYMBOL_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    get_tokenizer_steps,
    split_into_segments,
)
from tripgauge.llm.frames import text_or_empty
from tripgauge.llm.vocabularies import read_vocabulary

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids binary"

# Added to each word's last byte to form a distinct symbol if the model has an end-of-word suffix.
_END_OF_WORD_OFFSET = 256

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document into a row of ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    Special tokens in the text are recognised, but none are added and nothing is truncated. Null
    or empty text yields no tokens. Duplicate rows and rows with null ids are preserved. Other
    columns are ignored. The tokenizer must end each word at the next space, as common ones do.
    """
    spark = docs_df.sparkSession
    return _select_texts(docs_df).mapInArrow(
        _make_encode_fn(spark, _read_settings(spark, tokenizer_path)), _ENCODED_SCHEMA
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids``, including special tokens, into a ``decoded`` column.

    Token labels are passed to the tokenizer's decoder, or joined with spaces if it has none. Null
    or empty ids yield an empty string, and out-of-vocabulary ids raise an error. An existing
    ``decoded`` column is replaced; all other columns are preserved.
    """
    decode = _make_decode_fn(_read_settings(encoded_df.sparkSession, tokenizer_path))
    df = encoded_df.drop("decoded")
    return df.mapInArrow(
        decode, StructType([*df.schema, StructField("decoded", StringType())])
    )


def encode_and_decode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""
    settings = _read_settings(docs_df.sparkSession, tokenizer_path)
    encode = _make_encode_fn(docs_df.sparkSession, settings)
    decode = _make_decode_fn(settings)
    return _select_texts(docs_df).mapInArrow(
        lambda batches: decode(encode(batches)), f"{_ENCODED_SCHEMA}, decoded string"
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    text = make_valid_utf8(text_or_empty())
    return docs_df.select(col("doc_id").cast("bigint"), text.alias("text"))


def _make_encode_fn(spark: SparkSession, settings: dict) -> BatchTransform:
    broadcast_tables = spark.sparkContext.broadcast(
        tuple(_compile_model(settings["model"]))
    )
    pipeline_settings = _strip_vocabulary(settings)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(Automaton(*broadcast_tables.value), pipeline_settings)
        for batch in slice_batches_by_size(batches, "text", megabytes=6):
            ids = encoder.encode(batch["text"])
            counts = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "token_ids": ids}
            )

    return encode


def _make_decode_fn(settings: dict) -> BatchTransform:
    vocabulary = settings["model"]["vocab"] | _get_special_tokens(settings)
    id_to_label = {token_id: label for label, token_id in vocabulary.items()}
    labels = pa.array(
        [id_to_label.get(token_id, "") for token_id in range(max(id_to_label) + 1)]
    )
    pipeline_settings = _strip_vocabulary(settings)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Tokenizer.from_str(json.dumps(pipeline_settings)).decoder
        for batch in slice_batches_by_size(batches, "token_ids"):
            data, offsets = flatten_bytes(batch["token_ids"].fill_null(b""))
            doc_labels = pa.ListArray.from_arrays(
                offsets // 4, labels.take(data.view("<u4"))
            )
            if decoder is None:
                texts = pc.binary_join(doc_labels, " ")
            else:
                texts = pa.array(
                    map(decoder.decode, doc_labels.to_pylist()), pa.string()
                )
            yield batch.append_column("decoded", texts)

    return decode


class _Encoder:
    """Batch encoder that deduplicates segments before splitting and words before encoding."""

    def __init__(self, automaton: Automaton, pipeline_settings: dict) -> None:
        self._automaton = automaton
        self._splitter = WordSplitter(pipeline_settings)
        self._marks_last = bool(pipeline_settings["model"].get("end_of_word_suffix"))
        special_tokens = _get_special_tokens(pipeline_settings)
        self._specials = pa.array(
            [SPECIAL_TOKEN_MARKER + text.encode() for text in special_tokens],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [struct.pack("<I", token_id) for token_id in special_tokens.values()],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_and_concat(*split_into_segments(texts), self._encode_stretches)

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        words = self._splitter.split(segments.cast(pa.string()))
        return _encode_and_concat(words.flatten(), words.offsets, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += _END_OF_WORD_OFFSET * self._marks_last
        tokens, token_offsets = self._automaton.encode(symbols, offsets)
        buffers = [
            None,
            pa.py_buffer(4 * token_offsets),
            pa.py_buffer(tokens.astype("<u4")),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(
            pa.binary()
        )
        return pc.coalesce(
            self._special_ids.take(pc.index_in(words, self._specials)), packed
        )


def _encode_and_concat(
    values: pa.Array,
    offsets: np.ndarray | pa.Array,
    encode: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Encode each distinct value once, then concatenate ids per group delimited by ``offsets``."""
    dict_array = values.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


def _read_settings(spark: SparkSession, path: str) -> dict:
    settings = json.loads(read_vocabulary(spark, path))
    model = settings["model"]
    pre_tokenizers = get_tokenizer_steps(settings, "pre_tokenizer")
    if model.get("type") != "BPE" or "ByteLevel" not in [
        step["type"] for step in pre_tokenizers
    ]:
        raise ValueError(f"{path} is no byte-level BPE tokenizer")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        "add_prefix_space" for step in pre_tokenizers if step.get("add_prefix_space")
    ]
    for token in settings["added_tokens"]:
        if " " in token["content"] or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)):
            unsupported.append(f"the added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return settings


def _compile_model(model: dict) -> Automaton:
    suffix = model.get("end_of_word_suffix")

    def to_symbols(label: str) -> str:
        if not (suffix and label.endswith(suffix)) or label == suffix:
            return label.translate(SYMBOL_TO_BYTE)
        symbols = label.removesuffix(suffix).translate(SYMBOL_TO_BYTE)
        return symbols[:-1] + chr(_END_OF_WORD_OFFSET + ord(symbols[-1]))

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return compile_merges(
        {to_symbols(label): token_id for label, token_id in model["vocab"].items()},
        [(to_symbols(left), to_symbols(right)) for left, right in pairs],
    )


def _get_special_tokens(settings: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in settings["added_tokens"]}


def _strip_vocabulary(settings: dict) -> dict:
    return settings | {"model": settings["model"] | {"vocab": {}, "merges": []}}
