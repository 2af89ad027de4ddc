"""Token counts of a document's sections, from one encoding of the whole text.

A text is encoded once, as a model would read it, because encoding sections
one by one gives other tokens at their edges.  The tokens tile the text's bytes,
so each has a span, and spans are joined with the sections' intervals.  A token
that crosses a boundary is counted once: for the section that holds most of its
bytes, and on a tie for the earlier one.  The sections' counts so add up to the
document's.

Sections are the text's lines; a line break belongs to the line that it ends.
Texts of any length are encoded whole; memory grows with the longest one.  A null or
empty text has one empty section without tokens.  Repeated rows are
counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.words import text_bytes

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the pattern splits off before the next word, but for its last character.  The
# pattern's search gives up on very long runs, so these are split off here.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@cache
def _encoding(ranks_file: bytes, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the length in bytes of each of its tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(text: str, ranks_file: bytes) -> np.ndarray:
    """The tokens of ``text``."""
    encoding, one_word = _encoding(ranks_file)[0], _encoding(ranks_file, "(?s:.+)")[0]
    done, tokens = 0, []
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens.append(encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()))
        tokens.append(one_word.encode_to_numpy(text[run.start() : end], disallowed_special=()))
        done = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[done:], disallowed_special=())])


def attribute_tokens(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens per section, from the tokens' lengths and the sections' ends in bytes.

    A token goes to the section with most of its bytes, the earlier one on a tie.
    """
    stop = np.cumsum(lengths)
    start = stop - lengths
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop - 1, "right")
    owner = first.copy()
    for k in np.flatnonzero(first != last):
        inner = np.arange(first[k], last[k] + 1)
        held = np.minimum(ends[inner], stop[k]) - np.maximum(np.append(start[k], ends[inner[:-1]]), start[k])
        owner[k] = inner[int(held.argmax())]
    return np.bincount(owner, minlength=len(ends))


def section_tokens(documents: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document and line: ``section`` (from 0), ``start`` and ``end`` in bytes, and ``n_tokens``.

    ``vocabulary`` is a file of byte-pair ranks; by default one of the folder
    that the environment variable TOKENIZER_DIR names.  Only the driver reads it.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _encoding(sent.value)[1]
        for batch in batches:
            data, at = text_bytes(batch[1])
            rows, starts, stops, counts = [], [], [], []
            for k, whole in enumerate(batch[1]):
                ends = np.flatnonzero(data[at[k] : at[k + 1]] == 10) + 1
                size = int(at[k + 1] - at[k])
                ends = ends if len(ends) and ends[-1] == size else np.append(ends, size)
                tokens = encode(whole.as_py() or "", sent.value)
                rows.append(np.full(len(ends), k))
                starts.append(np.append(0, ends[:-1]))
                stops.append(ends)
                counts.append(attribute_tokens(lengths[tokens], ends) if len(tokens) else np.zeros(len(ends), np.int64))
            if rows:
                yield pa.RecordBatch.from_pydict({
                    doc_id: batch[0].take(pa.array(np.concatenate(rows))),
                    "section": np.concatenate([np.arange(len(r)) for r in rows]),
                    "start": np.concatenate(starts), "end": np.concatenate(stops), "n_tokens": np.concatenate(counts),
                })

    return source.mapInArrow(count, f"`{doc_id}` {source.schema[0].dataType.simpleString()}, section long, start long, end long, n_tokens long")
