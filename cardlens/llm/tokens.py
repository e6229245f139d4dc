"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from cardlens.llm.batches import batch_by_bytes, text_bytes

# Byte-level pre-tokenizer pattern. Alternatives without lookahead are grouped so they run as a single automaton,
# and whitespace is matched in fixed-size chunks so a long run does not overflow the regex engine's stack.
_BYTE_LEVEL_SPLIT = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{128})*\s{1,128}(?!\S)|\s"
_BATCH_BYTES = 1 << 20


def load_byte_level_bpe(path: str | Path) -> tiktoken.Encoding:
    """Load a byte-level BPE file from the ``tokenizers`` library as a tiktoken encoding.

    Produces the same IDs as ``tokenizers`` without added special tokens, in a tenth of the CPU time. In both, a
    special token's string within a text is encoded as that token. Files where the two could differ are rejected.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            f"{path} does not number its tokens in the order of their merges"
        )

    # The file stores visible bytes unchanged and maps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def token_pieces(
    docs: DataFrame, encoding: tiktoken.Encoding, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids`` (little-endian uint32).

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split: the first chunk holds the remainder and the rest are full. Each input row is chunked
    independently, even if its ID is null or duplicated.
    """
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)
    eos_bytes = np.array([end_id], "<u4").tobytes()

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in batch_by_bytes(batch["text"], _BATCH_BYTES):
                chunks = []
                for row, text in enumerate(texts, row_offset):
                    encoded = encoding_bc.value.encode_to_numpy(
                        text.decode(errors="replace"), allowed_special="all"
                    )
                    ids = encoded.astype("<u4").tobytes() + eos_bytes
                    start = 0
                    for chunk_id, stop in enumerate(
                        range(len(encoded) % capacity + 1, len(encoded) + 2, capacity)
                    ):
                        chunks.append(
                            (
                                row,
                                chunk_id,
                                start,
                                stop - start,
                                ids[4 * start : 4 * stop],
                            )
                        )
                        start = stop
                row_offset += len(texts)
                rows, chunk_ids, *rest = zip(*chunks)
                columns = [
                    batch["doc_id"].take(pa.array(rows)),
                    pa.array(chunk_ids, pa.int32()),
                    *map(pa.array, rest),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts_df = docs.select("doc_id", text_bytes().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize_and_chunk,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )
