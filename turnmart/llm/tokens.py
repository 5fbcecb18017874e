"""Token ids of documents, cut into pieces that fit a training sequence."""

import os
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from turnmart.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from turnmart.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
REMEMBERED_WORDS = 1 << 20

_IDS = pa.list_(pa.uint32())
_STRINGS_PER_CALL = 256
_SPACING_PROBE = " It's  a\tprobe, of\r\n12 words. "


class Encoder:
    """Gives the ids that a ``tokenizers`` file gives, without special tokens added.

    A tokenizer that drops white space encodes a text word by word. Then each distinct word is
    encoded once and remembered, the earliest and so the commonest ones for good.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, parts = (
            pa.array(probe) for probe in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._word_by_word = (
            self._encode(whole).flatten() == self._encode(parts).flatten()
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if not self._word_by_word:
            return self._encode(texts)
        words = EncodedWords.of(texts)
        return to_list_array(
            *words.spell_out(self._recall(words.vocabulary.cast(pa.string())))
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        places = np.full(len(words), -1)
        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, self._encode(new)])
        self._words = pa.concat_arrays([self._words, new])[:REMEMBERED_WORDS]
        self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(places)

    def _encode(self, strings: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _IDS)]
        for some in batched(strings.to_numpy(zero_copy_only=False), _STRINGS_PER_CALL):
            results = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            encoded.append(pa.array([result.ids for result in results], _IDS))
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> Encoder:
    # A task has one core, but the tokenizer would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut only where they exceed ``max_tokens``.

    One row per ``piece`` (from 0) of a ``doc_id``, with its ``start`` in the document, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit numbers. A null or empty text is
    the end id alone, and repeated rows each give their pieces. Executors open ``tokenizer_path``.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = _get_encoder(tokenizer_path).encode(batch["text"])
        sizes = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
            ID_TYPE
        )
        firsts = lengths_to_offsets(sizes // max_tokens + 1)
        document = offsets_to_segment_ids(firsts)
        piece = np.arange(len(document)) - firsts[document]
        length = np.minimum(sizes[document] + 1 - piece * max_tokens, max_tokens)
        columns = {
            "doc_id": batch["doc_id"].take(document),
            "piece": piece.astype(np.int32),
            "start": piece * max_tokens,
            "length": length,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
        return pa.record_batch(columns)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_slices(texts, cut, PIECE_SCHEMA)
