"""Rearranging texts so that a model learns to fill in what is missing between two parts.

A text is cut in two places into prefix, middle and suffix, and the middle goes
to the end, behind a mark.  The texts of a batch are one array of bytes.  Every
part of a text moves by one distance, so the distances of all bytes follow from
their changes at the cuts, by a cumulative sum; the bytes are scattered to their
new places at once, and gathered from there to restore the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import arrays

# The marks before prefix, suffix and middle.
MARKS = (b"<P>", b"<S>", b"<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = FORMS = ("plain", "psm", "spm")
BLOCK = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARKED = np.zeros(256, bool)
_MARKED[[mark[1] for mark in MARKS]] = True


def _count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between each two neighbours of ``bounds``."""
    if not len(flags):
        return np.zeros(len(bounds) - 1, np.int64)
    counts = np.add.reduceat(np.append(flags, False), bounds[:-1], dtype=np.int64)
    return np.where(np.diff(bounds) > 0, counts, 0)


def _nth(flags: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Where the ``nth`` set flags are, counted from 0."""
    edges = np.arange(0, len(flags), BLOCK)
    found = np.add.reduceat(flags, edges, dtype=np.int64) if len(flags) else edges
    before = np.cumsum(found) - found
    block, at = np.searchsorted(before, nth, "right") - 1, np.empty_like(nth)
    for b in np.unique(block):
        here = block == b
        at[here] = b * BLOCK + np.flatnonzero(flags[b * BLOCK:(b + 1) * BLOCK])[nth[here] - before[b]]
    return at


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and in which row."""
    at = np.flatnonzero((data[:-2] == ord("<")) & _MARKED[data[1:-1]] & (data[2:] == ord(">")))
    row = np.searchsorted(bounds, at, "right") - 1
    inside = at + 3 <= bounds[row + 1]
    return at[inside], row[inside]


def _moved(starts: np.ndarray, targets: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For ``size`` bytes, in blocks, the places to which they go.

    Parts begin at the ascending ``starts``, some of them empty, and go to ``targets``.
    """
    change = np.diff(targets - starts, prepend=0)
    moved = 0
    for a in range(0, size, BLOCK):
        b = min(a + BLOCK, size)
        first, last = np.searchsorted(starts, (a, b))
        shift = np.zeros(b - a, np.int64)
        np.add.at(shift, starts[first:last] - a, change[first:last])
        shift[0] += moved
        np.cumsum(shift, out=shift)
        moved = shift[-1]
        yield slice(a, b), shift + np.arange(a, b)


def _layout(lengths: np.ndarray, form: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in outputs that begin at ``begin``."""
    prefix, middle, suffix = lengths.T
    mark = np.where(form == 0, 0, 3)
    late = form == 2
    return begin[:, None] + np.stack([mark + late * (suffix + mark), 3 * mark + prefix + suffix,
                                      mark + ~late * (prefix + mark)], axis=1)


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _rearrange(batches: Iterable[pa.RecordBatch], plain: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.groups(batches, "text"):
        data, bounds = arrays.flat(batch.column("text"))
        draws = np.frombuffer(arrays.flat(batch.column("draws"))[0], ">u4").reshape(-1, 4).astype(np.int64)
        letter, first_byte = _LETTER[data], (data & 0xC0) != 0x80
        unit = first_byte.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        unit[bounds[:-1][np.diff(bounds) > 0]] = True

        n = _count(unit, bounds)
        form = np.where(draws[:, 3] % 100 < suffix_first, 2, 1)
        form[(n == 0) | (draws[:, 2] % 100 >= 100 - plain)] = 0
        form[_marks(data, bounds)[1]] = 0
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        cuts[form == 0] = n[form == 0, None]
        at = np.repeat(bounds[1:, None], 2, axis=1)
        inner = cuts < n[:, None]
        at[inner] = _nth(unit, ((np.cumsum(n) - n)[:, None] + cuts)[inner])

        starts = np.column_stack([bounds[:-1], at])
        ends = np.column_stack([at, bounds[1:]])
        places = _bounds(np.diff(bounds) + np.where(form == 0, 0, 9))
        targets = _layout(ends - starts, form, places[:-1])
        output = np.empty(places[-1], np.uint8)
        for part, place in _moved(starts.ravel(), targets.ravel(), len(data)):
            output[place] = data[part]
        for k, mark in zip((0, 2, 1), MARKS):
            output[targets[form > 0, k, None] + np.arange(-3, 0)] = np.frombuffer(mark, np.uint8)

        chars = _count(first_byte, np.append(starts.ravel(), bounds[-1])).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(np.array(FORMS, object)[form], pa.string()),
             *(pa.array(chars[:, k], mask=form == 0) for k in (0, 1)),
             arrays.column(output, places, pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) rearranged: ``output`` and its ``form``.

    A text has ``n`` units: runs of ASCII letters, and single other characters.
    Of 100 texts about ``plain`` stay as they are, as do empty ones and those
    that hold a mark; of the others ``suffix_first`` have the suffix before the
    prefix.  The digest of ``seed`` and id decides on form and cuts, so repeated
    runs agree, and rows that share an id share their draws.  A null text is an
    empty one, a null id draws as an empty one.  ``prefix_chars`` and
    ``middle_chars`` are null where the text stays plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.unhex(F.substring(digest, 1, 32)).alias("draws"))
    return texts.mapInArrow(
        lambda batches: _rearrange(batches, plain, suffix_first),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def _restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.groups(batches, "output"):
        data, bounds = arrays.flat(batch.column("output"))
        form = np.array([FORMS.index(f) for f in batch.column("form").to_pylist()], np.int64)
        at, row = _marks(data, bounds)
        at = at[form[row] > 0]
        if len(at) != 3 * np.count_nonzero(form):
            raise ValueError("a rearranged text must hold three marks")
        # The parts of an output in its own order; a plain one is all prefix.
        sources = np.repeat(bounds[1:, None], 3, axis=1)
        sources[:, 0] = bounds[:-1]
        sources[form > 0] = at.reshape(-1, 3) + 3
        ends = np.repeat(bounds[1:, None], 3, axis=1)
        ends[form > 0, :2] = at.reshape(-1, 3)[:, 1:]
        order = np.array([[0, 2, 1], [0, 2, 1], [1, 2, 0]])[form]  # of prefix, middle and suffix
        sources, ends = (np.take_along_axis(x, order, axis=1) for x in (sources, ends))

        lengths = ends - sources
        places = _bounds(lengths.sum(axis=1))
        text = np.empty(places[-1], np.uint8)
        starts = _bounds(lengths.ravel())[:-1]
        for part, place in _moved(starts, sources.ravel(), len(text)):
            text[part] = data[place]
        yield pa.RecordBatch.from_arrays([*batch.columns, arrays.column(text, places, pa.string())],
                                         names=[*batch.schema.names, "text"])


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the original ``text``, rebuilt from ``output`` and ``form`` alone."""
    rest = rearranged.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(_restore, f"{schema}, text string")
