"""Find licence notices in documents by MinHash over text windows.

Words are runs of letters and digits in lower case, and shingles are three of
them.  Notices fall into classes by length, and for each class the text is cut
into windows of twice the longest notice that overlap by half, so any notice
lies whole in a window.  A notice then has at least a fifth of its window's
shingles, and with ``HASHES`` bands of one minimum each the two agree in a band
with a probability above 99.9 percent.  A notice found that way is verified: the
share of its shingles that the document holds at that place must reach
``MIN_CONTAINMENT``.

A null or empty text has no notices.  Repeated rows are scanned each; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.license_templates import TEMPLATES
from toponym.llm.words import TERMS, Words, mix, slices

SHINGLE_WORDS = 3
HASHES = 32
MIN_CONTAINMENT = 0.8

_U = np.uint64
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=_U)) | _U(1)


def _templates(texts: Mapping[str, Sequence[str]]) -> dict[int, list[tuple[str, np.ndarray]]]:
    """Notices and their shingles, by half the length of the windows that hold them."""
    classes: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, notices in texts.items():
        for notice in notices:
            (_, _, words), = slices(pa.array([notice]), lower=True, kinds=TERMS)
            shingles = np.unique(words.windows(SHINGLE_WORDS)[1])
            if len(shingles):
                # The smallest power of two from the number of shingles on.
                classes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles))
    return classes


def _minima(shingles: np.ndarray, half: int) -> np.ndarray:
    """Per hash function and window of ``2 * half`` shingles: the smallest hash."""
    starts = np.arange(0, len(shingles), half)
    blocks = np.array([np.minimum.reduceat(shingles * f, starts) for f in _FACTORS])
    return np.minimum(blocks, np.roll(blocks, -1, axis=1)) if len(starts) > 1 else blocks


def _scan(words: Words, classes: dict[int, list[tuple[str, np.ndarray]]]) -> dict[tuple[int, str], tuple[float, int]]:
    """Per row and licence: the best containment and the notice's first word."""
    at, shingles = words.windows(SHINGLE_WORDS)
    found: dict[tuple[int, str], tuple[float, int]] = {}
    for half, notices in classes.items() if len(shingles) else ():
        minima = _minima(shingles, half)
        for name, own in notices:
            signature = np.array([(own * f).min() for f in _FACTORS])
            for window in np.flatnonzero((minima == signature[:, None]).any(axis=0)):
                inside = slice(window * half, (window + 2) * half)
                hit = np.isin(shingles[inside], own)
                rows = words.row[at[inside]]
                for row in np.unique(rows[hit]):
                    held = hit & (rows == row)
                    share = len(np.unique(shingles[inside][held])) / len(own)
                    first = int(at[inside][held][0] - words.first[row])
                    if share >= MIN_CONTAINMENT and (share, -first) > (found.get((row, name), (0.0, 0))[0], -found.get((row, name), (0.0, 0))[1]):
                        found[row, name] = (share, first)
    return found


def scan_licenses(documents: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document and licence it mentions: ``license``, ``containment`` and ``word``, where the notice begins."""
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))
    classes = _templates(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(first + row, name, *best) for first, _, words in slices(batch[1], lower=True, kinds=TERMS) for (row, name), best in sorted(_scan(words, classes).items())]
            yield pa.RecordBatch.from_pydict({
                doc_id: batch[0].take(pa.array([f[0] for f in found], pa.int64())),
                "license": pa.array([f[1] for f in found], pa.string()),
                "containment": pa.array([f[2] for f in found], pa.float64()),
                "word": pa.array([f[3] for f in found], pa.int64()),
            })

    return source.mapInArrow(scan, f"`{doc_id}` {source.schema[0].dataType.simpleString()}, license string, containment double, word long")
